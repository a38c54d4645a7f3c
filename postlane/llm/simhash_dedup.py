"""Near duplicates by SimHash, found through an inverted index on byte positions.

Two 64-bit fingerprints that differ in at most three bits agree in at least five of
their eight bytes.  The index therefore holds each fingerprint under its bytes at
chosen sets of four positions.  The fourteen sets are those whose position numbers
XOR to zero: every five positions contain exactly one of them, so each pair sought
meets in some list, while unrelated fingerprints must agree in 32 bits to meet.
Within a list the shared positional bytes of each pair are tallied, pairs below the
guaranteed count are left, and the rest are verified by their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.llm.common import documents, with_group_value, written
from postlane.llm.components import components
from postlane.llm.simhash_bits import fingerprint

POSITIONS = [c for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]
#: The index finds every pair up to this distance.
MAX_BITS = 3
#: Fingerprints of a list that are compared at a time; longer lists are dealt out as pairs of such blocks.
BLOCK = 4096


def linked(left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints of `left` (rows) and `right` (columns) are within `max_bits`."""
    differ = left[:, None] ^ right[None, :]
    shared = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(axis=2, dtype=np.uint8)
    return (shared >= 8 - max_bits) & (np.bitwise_count(differ) <= max_bits)


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within `max_bits` would: fewer than there are rows."""
    root, links = np.arange(len(prints)), []
    for i in range(1, len(prints)):
        near = np.flatnonzero(linked(prints[i: i + 1], prints[:i], max_bits)[0])
        _, at = np.unique(root[near], return_index=True)
        for j in near[at]:
            links.append((i, int(j)))
            root[root == root[j]] = root[i]
    return links


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) between the distinct fingerprints in column `print` that lie within `max_bits`."""
    byte = [F.shiftrightunsigned("print", 8 * i).bitwiseAND(F.lit(255)) for i in range(8)]
    lists = [F.struct(F.lit(n).cast("byte").alias("positions"), sum(
        (F.shiftleft(byte[i], 8 * k) for k, i in enumerate(p)), F.lit(0).cast("long")).alias("bytes"))
        for n, p in enumerate(POSITIONS)]
    postings = prints.select("print", F.explode(F.array(*lists)).alias("list"))
    blocks = F.ceil(F.col("rows") / BLOCK).cast("int")
    lengths = postings.groupBy("list").agg(F.count("*").alias("rows")).filter("rows > 1")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(
        F.least(i, F.col("own")).alias("low"), F.greatest(i, F.col("own")).alias("high")))
    dealt = (postings.join(lengths, "list").withColumn("blocks", blocks).withColumn("own", own)
             .select("print", "list", F.explode(pairs).alias("pair"))
             .groupBy("list", "pair").agg(F.collect_list("print").alias("prints")).select("prints"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(p[i], p[j]) for p in map(np.asarray, batch.column(0).to_pylist())
                     for i, j in spanning_links(p, max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([int(x[k]) for x in found], pa.int64()) for k in (0, 1)],
                                             ["a", "b"])

    return dealt.mapInArrow(link, "a long, b long").distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                max_bits: int = MAX_BITS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by steps of at most `max_bits` bits.

    Returns one row per input row: the id, the columns named in `carry`, fingerprint (16
    hex digits), component_id (smallest id that links reach) and kept, true for one row of
    each group: that with the smallest id, null ids last, one of several with the same id.
    Null texts count as empty; texts without words share the fingerprint zero.  Other
    columns of `docs` are not read.  An empty table gives an empty result.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits is from 0 to {MAX_BITS}")

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t or "", shingle) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    rows = written(docs.select(F.col(id_col).alias("id"), *carry, prints_of(text_col).alias("print"))
                   .withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    prints = written(rows.groupBy("print").agg(first, F.count("*").alias("rows")), "distinct-fingerprints")
    members = components(near_links(prints, max_bits)).withColumnRenamed("node", "print")
    roots = members.join(prints, "print").groupBy("root").agg(F.min("first").alias("group_first"))
    groups = written(prints.join(members.join(roots, "root").drop("root"), "print", "left").select(
        "print", "rows", F.coalesce("group_first", "first").alias("first")), "fingerprint-groups")
    return with_group_value(rows, groups, "print", "first", F.xxhash64("row")).select(
        F.col("id").alias(id_col), *carry, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: its fingerprint and the smallest document of its near-duplicate group."""
    return near_copies(documents(spark, source_dir)).drop("kept")
