"""Finds a place for posts that the ingest held back because they had none."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.operators.records import flatten_statuses
from postlane.plans.streams import WON_BACK, active_config, missing_place_statuses, run_ingest, won_back_folder
from postlane.schemas import PLACE
from postlane.session import run_dir
from postlane.sources.tables import read_table, table_path


def usual_countries(statuses: DataFrame) -> DataFrame:
    """(author, country): the country on most of an author's distinct statuses; the first by name among equals.

    Authors without a country have no row.  Counts are made per author and country first, so
    that an author with very many posts is one row a country when they are compared.
    """
    counts = (statuses.select(F.col("user.id").alias("author"), F.col("place.country").alias("country"), "id")
              .where("author IS NOT NULL AND country IS NOT NULL")
              .groupBy("author", "country").agg(F.count_distinct("id").alias("posts")))
    best = F.min(F.struct((-F.col("posts")).alias("order"), "country"))
    return counts.groupBy("author").agg(best.alias("best")).select("author", "best.country")


def win_back_posts(spark: SparkSession, topic_dir: str, statuses: DataFrame) -> None:
    """Gives held statuses the country that their author usually posts from, as ``statuses`` show it.

    They leave the held ones at once, and the ingest publishes them with its next micro-batch.
    Statuses whose author is unknown or has no usual country stay held, until a later call
    finds one.  Calling again wins back nothing twice.
    """
    held = missing_place_statuses(spark, topic_dir, "delivery")
    found = held.join(usual_countries(statuses), F.col("user.id") == F.col("author"))
    place = F.struct(*[(F.col("country") if f.name == "country" else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in PLACE])
    found.withColumn("place", place).select(*WON_BACK.names).write.mode("append").parquet(won_back_folder(topic_dir))


def recover_posts_without_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """The posts that an ingest of the landed feed held for want of a place, published with their author's usual country."""
    feed, work, config = table_path(source_dir, "statuses"), run_dir(spark, "places"), active_config(spark, source_dir)
    topic_dir = run_ingest(spark, feed, work, *config)
    win_back_posts(spark, topic_dir, read_table(spark, source_dir, "statuses"))
    run_ingest(spark, feed, work, *config)
    return flatten_statuses(spark.read.schema(WON_BACK).parquet(won_back_folder(topic_dir)))
