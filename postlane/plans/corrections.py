"""Jobs that correct or trace the archived master: versions, withdrawn posts, recovered rejects."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postlane.functions.payloads import decode_post_columns
from postlane.operators.records import valid_writes
from postlane.operators.upsert import ORDER, latest_with_order, write_order
from postlane.plans.master import (MASTER_NAMESPACE, archive_topic, master_writes, notices, provision_master,
                                   rejects_folder)
from postlane.plans.views import master_view_rows, view_table
from postlane.schemas import MASTER_COLUMNS, MASTER_KEY
from postlane.session import run_dir
from postlane.sinks.keyed_table import KeyedTable
from postlane.sources.tables import read_table, table_path, topic_messages

# Topic whose valid payloads withdraw the post that they name.
NOTICES_TOPIC = "tweet_audit"
REJECTS = "partition int, offset bigint, timestamp timestamp, payload string, reason string"
RECOVERED = StructType([StructField("message", StringType())])


def versions(writes: DataFrame) -> DataFrame:
    """The versions of every key: writes that change a value, numbered, with the time each was valid."""
    row = F.struct(*[c for c in MASTER_COLUMNS if c not in MASTER_KEY])
    key = Window.partitionBy(*MASTER_KEY)
    changed = ~row.eqNullSafe(F.lag("row").over(key.orderBy(ORDER, "row")))
    opened = writes.withColumn("row", row).withColumn("changed", changed).where("changed")
    by_order = key.orderBy(ORDER, "row")
    return opened.select(
        *MASTER_KEY, F.row_number().over(by_order).alias("version"), "userid", "tweetusername", "countryname",
        "friendscount", F.col(f"{ORDER}.ts").alias("valid_from"), F.lead(f"{ORDER}.ts").over(by_order).alias("valid_to"))


def master_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each archived post; rows without valid_to are the master as it stands."""
    writes = valid_writes(topic_messages(spark, source_dir))
    return versions(master_writes(writes, read_table(spark, source_dir, "material")))


def withdraw_posts(spark: SparkSession, work: str, ids: DataFrame, view: KeyedTable) -> None:
    """Removes posts from the master under ``work`` for good, and rebuilds the friend-count view without them.

    ``ids`` holds their ``tweetid``.  They are kept in a table beside the master, which every
    archive load reads, so that no later delivery brings a post back.  Stop streams that write
    the master first.  Withdrawing again changes nothing.
    """
    honoured = notices(spark, work)
    honoured.withdrawn.write(ids.select("tweetid").where("tweetid IS NOT NULL").distinct().withColumn(ORDER, write_order(0)))
    master = provision_master(spark, work)
    master.replace(honoured.applied_to(latest_with_order(master.writes(), MASTER_KEY)))
    view.replace(master_view_rows(master.read()))


def apply_deletion_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master without the posts that a notice on the audit topic withdraws.

    The topic is loaded once more afterwards, which doesn't bring them back.
    """
    work, topic = run_dir(spark, "deletions"), table_path(source_dir, "topic_messages")
    archive_topic(spark, topic, work, read_table(spark, source_dir, "material"))
    ids = valid_writes(topic_messages(spark, source_dir, NOTICES_TOPIC)).select("tweetid")
    withdraw_posts(spark, work, ids, view_table(spark, f"{work}/batch_view/friendcountview"))
    return archive_topic(spark, topic, work).read()


def scrub_locations(spark: SparkSession, work: str, asked: DataFrame) -> None:
    """Takes the country from an author's posts up to a given one, in the master under ``work``.

    ``asked`` holds ``userid`` and ``tweetid`` of each notice.  The furthest notice of each author is kept in a
    table beside the master, which every archive load reads.  Stop streams that write the
    master first.  Asking again changes nothing.
    """
    honoured, master = notices(spark, work), provision_master(spark, work)
    honoured.scrubbed.write(asked.select("userid", "tweetid", write_order(0, off="tweetid").alias(ORDER)).where("userid IS NOT NULL"))
    master.replace(honoured.applied_to(latest_with_order(master.writes(), MASTER_KEY)))


def statuses_without_scrubbed_locations(statuses: DataFrame, asked: DataFrame) -> DataFrame:
    """The status feed, in which posts covered by a location notice have neither place nor point."""
    upto = asked.groupBy(F.col("userid").alias("_author")).agg(F.max("tweetid").alias("_upto"))
    covered = F.coalesce(F.col("id") <= F.col("_upto"), F.lit(False))
    return statuses.join(upto, F.col("user.id") == F.col("_author"), "left").withColumns(
        {c: F.when(~covered, F.col(c)) for c in ("place", "geo")}).drop("_author", "_upto")


def apply_location_scrub_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master in which posts named by notices on the audit topic have lost their country.

    The landed feed is written anew without their places and points, and the topic is loaded
    once more afterwards, which doesn't bring the countries back.
    """
    work, topic = run_dir(spark, "locations"), table_path(source_dir, "topic_messages")
    archive_topic(spark, topic, work, read_table(spark, source_dir, "material"))
    asked = valid_writes(topic_messages(spark, source_dir, NOTICES_TOPIC)).select("userid", "tweetid")
    scrub_locations(spark, work, asked)
    statuses_without_scrubbed_locations(read_table(spark, source_dir, "statuses"), asked).write.parquet(f"{work}/landed/statuses")
    return archive_topic(spark, topic, work).read()


def _message() -> Column:
    """What tells one message from another: its place on the topic and its content."""
    return F.sha2(F.to_json(F.struct("partition", "offset", F.unix_micros("timestamp"), "payload")), 256)


def _recovered(spark: SparkSession, work: str) -> KeyedTable:
    return KeyedTable.create_if_absent(spark, f"{work}/{MASTER_NAMESPACE}/recovered_messages", RECOVERED, ["message"])


def quarantine(spark: SparkSession, work: str) -> DataFrame:
    """Messages that the archive under ``work`` rejected and no replay has recovered since."""
    rejects = spark.read.schema(REJECTS).option("recursiveFileLookup", "true").parquet(rejects_folder(work))
    recovered = _recovered(spark, work).writes().select("message")
    return rejects.withColumn("message", _message()).join(recovered, "message", "left_anti").drop("message")


def replay_rejects(spark: SparkSession, work: str) -> None:
    """Judges messages that were rejected for an unknown field again, without their unknown fields.

    Those that are valid now are written to the master at their own place in the write order
    and leave the quarantine; all others stay there.  Replaying again changes nothing.
    """
    rejects = quarantine(spark, work).where("reason = 'unknown_field'").drop("reason")
    judged = decode_post_columns(rejects, "payload", extra_fields=True).where("reason IS NULL").withColumns(
        {ORDER: write_order(1, "timestamp", "partition", "offset"), "message": _message()})
    provision_master(spark, work).write(notices(spark, work).applied_to(judged))
    _recovered(spark, work).write(judged)


def reprocess_rejects_to_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master after an archive load whose quarantined messages with extra fields were replayed."""
    work = run_dir(spark, "replayed-rejects")
    master = archive_topic(spark, table_path(source_dir, "topic_messages"), work, read_table(spark, source_dir, "material"))
    replay_rejects(spark, work)
    return master.read()
