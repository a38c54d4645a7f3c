"""Text and table helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.session import run_dir

#: A word is a run of anything but space, tab, newline, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_of(column: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other character alone."""
    return F.translate(text, UPPER, LOWER)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def drawn_by_label(rows: DataFrame, label: str, most: int, *keys: str) -> DataFrame | None:
    """About `most` rows of each label (0 or 1) at most, by a hash of `keys`; None without rows of both.

    Each label has its own share, so that a rare one is not lost among the other's rows.
    """
    sizes = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if len(sizes) < 2:
        return None
    space = 1 << 30
    limit = lambda value: int(space * min(1.0, most / sizes[value]))
    return rows.filter(F.pmod(F.xxhash64(F.lit(9), *keys), F.lit(space)) < F.when(
        F.col(label) == 1, limit(1)).otherwise(limit(0)))


def with_group_value(rows: DataFrame, groups: DataFrame, key: str, value: str, spread: Column) -> DataFrame:
    """Adds to each row the `value` of its group, or null if `groups` doesn't hold its key.

    `groups` is a written table with one row per key, whose column `rows` says how many rows
    share the key.  Those with over a thousandth of these rows, fewer than a thousand groups
    at any size, are broadcast.  The other groups are joined by key; rows that have their
    value already are dealt out by `spread` there, so that no task takes in a large group.
    """
    total = groups.agg(F.sum("rows")).first()[0] or 0
    large = F.col("rows") * 1000 > total
    first = groups.filter(large).select(key, F.struct(value).alias("of_large"))
    rest = groups.filter(~large).select(key, F.struct(value).alias("of_small"), F.lit(0).cast("long").alias("dealt"))
    return (rows.join(F.broadcast(first), key, "left")
            .withColumn("dealt", F.when(F.col("of_large").isNull(), F.lit(0)).otherwise(spread))
            .join(rest, [key, "dealt"], "left")
            .withColumn(value, F.coalesce("of_large", "of_small")[value]).drop("of_large", "of_small", "dealt"))


def written(df: DataFrame, job: str) -> DataFrame:
    """Writes the rows to a new folder in the shared state folder and reads them back.

    Cuts the lineage: later steps reread the files, also after executors are lost,
    and a costly pass over the texts runs once however often its result is used.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
