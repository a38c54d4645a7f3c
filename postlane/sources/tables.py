"""Batch readers for the landed tables and the two configuration tables.

Each table lives at ``<source_dir>/<name>.parquet``.  Data tables are read with
their declared schema so a batch job and its streaming twin see the same
columns.  Configuration tables (tracked terms, location boxes) don't grow with
the data: they are read on the driver and become one constant inside the
expressions that look for them, which is cheaper than a join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane import schemas
from postlane.functions.geo import Box
from postlane.functions.text import normalize_term

_DECLARED = {
    "statuses": schemas.STATUS,
    "topic_messages": schemas.TOPIC_RECORD,
    "material": schemas.MASTER,
    "friendcount_view": schemas.VIEW,
    "track_terms": schemas.TRACK_TERMS,
    "geo_boxes": schemas.GEO_BOXES,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A landed table, with its declared schema when it has one."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(source_dir, name))


def topic_messages(spark: SparkSession, source_dir: str, topic: str = schemas.POSTS_TOPIC) -> DataFrame:
    """Captured topic records of one topic."""
    return read_table(spark, source_dir, "topic_messages").where(F.col("topic") == F.lit(topic))


def active_terms(track_terms: DataFrame) -> list:
    """Distinct normalised active terms, ascending; empty and null terms dropped."""
    norm = (track_terms.where(F.col("active"))
            .select(normalize_term(F.col("term")).alias("term"))
            .where(F.col("term").isNotNull() & (F.col("term") != ""))
            .distinct())
    return sorted(r["term"] for r in norm.collect())


def active_boxes(geo_boxes: DataFrame, name: str = None) -> list:
    """Active location boxes (or the one box of that name, active or not), by id."""
    df = geo_boxes.where(F.col("active")) if name is None else geo_boxes.where(F.col("name") == name)
    rows = df.select("box_id", "name", "west", "south", "east", "north").collect()
    return sorted((Box(r["box_id"], r["name"], r["west"], r["south"], r["east"], r["north"])
                   for r in rows), key=lambda b: b.box_id)
