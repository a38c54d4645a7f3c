"""Exact duplicates, found by merging sorted runs of text digests in a tree.

Every input partition makes one run: its digests in order, each with the first row
that carries it.  The runs then meet in binomial rounds, `FAN_IN` neighbours at a
time, and each merge keeps the first row and adds up the counts.  A digest carried
by a third of all rows therefore reaches no task more than `FAN_IN` times a round.
The way back goes through the first-round runs as well, so a large group of copies
is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.llm.common import SPACE, documents, text_of, written

#: Runs that one merge takes in: four binomial rounds of pairs at once.
FAN_IN = 16
#: Digest, and the length and second hash that a match must share as well.
KEY = ["digest", "n_bytes", "checksum"]


def digest_runs(docs: DataFrame, id_col: str, text_col: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """One narrow row per document, in runs (partitions) sorted by digest."""
    text = F.regexp_replace(text_of(text_col), SPACE, " ")
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*carry).alias("carried") if carry else
                       F.lit(None).cast("int").alias("carried"), text.alias("normal"))
    return rows.select(
        "id", "carried", F.unhex(F.sha2("normal", 256)).alias("digest"), F.octet_length("normal").alias("n_bytes"),
        F.xxhash64("normal").alias("checksum"), F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row")).sortWithinPartitions("digest")


def merge_runs(runs: DataFrame, n_runs: int) -> tuple[DataFrame, DataFrame]:
    """(first-round runs, one row for each digest): first row and number of rows."""
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    leaves = runs.groupBy("run", *KEY).agg(first, F.count("*").alias("copies"))
    merged, left = leaves, n_runs
    while left > 1:
        merged = (merged.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int")).groupBy("run", *KEY)
                  .agg(F.min("first").alias("first"), F.sum("copies").alias("copies")))
        left = -(-left // FAN_IN)
    return leaves, merged.drop("run")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Which rows have equal texts, and which row of each group stays.

    Texts are equal when identical after each run of white space is read as one space;
    null counts as empty.  Returns one row per input row: the id, the columns named in
    `carry`, keep_id (smallest id of the group), group_size, kept, text_sha256 (of the
    normalised text).  Exactly one row of a group is kept: null ids come last, and of
    rows with the same id one is taken.  Other columns of `docs` are not read, so their
    names can't clash.  An empty table gives an empty result.
    """
    runs = written(digest_runs(docs, id_col, text_col, carry), "digest-runs")
    n_runs = (runs.agg(F.max("run")).first()[0] or 0) + 1
    leaves, merged = merge_runs(runs, n_runs)
    groups = merged.filter("copies > 1")
    shared = leaves.select("run", *KEY).join(groups, KEY)
    alone = F.col("first").isNull()
    return runs.join(shared, ["run", *KEY], "left").select(
        F.col("id").alias(id_col), *[F.col(f"carried.{c}").alias(c) for c in carry],
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: the copy that stays, the size of its group and the digest of its text."""
    return exact_copies(documents(spark, source_dir))


#: The same result in SQL for texts, for tests.
EXACT_COPIES_SQL = r"""
WITH t AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
           FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""
