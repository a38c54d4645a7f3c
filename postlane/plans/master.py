"""Jobs that build or report on the keyed master table (tweetid, createdat)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from postlane.functions.text import millis_to_date
from postlane.operators.records import (decode_messages, friend_threshold_rows as _threshold,
                                        master_to_posts, post_messages)
from postlane.operators.upsert import ORDER, write_order
from postlane.schemas import MASTER, MASTER_COLUMNS, MASTER_KEY, POSTS_TOPIC, TOPIC_RECORD
from postlane.session import run_dir
from postlane.sinks.keyed_table import KeyedTable
from postlane.sources.streams import topic_stream
from postlane.sources.tables import read_table, table_path, topic_messages
from postlane.streaming.archive import Notices, archive_handler
from postlane.streaming.ingest import topic_records
from postlane.streaming.runner import run_until_drained, start_foreach_batch

MASTER_NAMESPACE = "master_dataset"
MASTER_TABLE = "material"
WITHDRAWN = StructType([StructField("tweetid", LongType())])
SCRUBBED = StructType([StructField("userid", LongType()), StructField("tweetid", LongType())])


# Expected-result SQL (DuckDB dialect) over the landed tables registered as views
# under their table names.  Each *_SQL text returns the rows of the job of the
# same name; the tests run it and compare.

FRIEND_THRESHOLD_ROWS_SQL = """
    SELECT userid, createdat, friendscount FROM material WHERE friendscount > 500
"""

LATEST_FRIENDCOUNT_PER_USER_SQL = """
    SELECT userid, createdat, friendscount FROM (
      SELECT userid, createdat, friendscount,
             row_number() OVER (PARTITION BY userid ORDER BY createdat DESC, friendscount DESC) AS rn
      FROM material WHERE userid IS NOT NULL AND friendscount IS NOT NULL
    ) WHERE rn = 1
"""

CREATE_MASTER_IF_ABSENT_SQL = """
    SELECT DISTINCT tweetid, createdat, userid, tweetusername, countryname, friendscount FROM material
"""

MASTER_BY_CREATED_DAY_SQL = """
    SELECT tweetid, createdat, userid, tweetusername, countryname, friendscount,
           DATE '1970-01-01' + CAST(floor(createdat / 86400000) AS INTEGER) AS created_day
    FROM material
"""


def provision_master(spark: SparkSession, work: str, prior: DataFrame = None, schema: StructType = MASTER,
                     bucketed: bool = True) -> KeyedTable:
    """Create namespace and keyed master table if absent.

    ``prior`` (the master as it stood before this load) becomes the new
    table's starting rows, older than any message.  An existing table keeps its data and gains
    the columns of ``schema`` that it lacks.  For loads in many small batches it should not be ``bucketed``.
    """
    master = KeyedTable.create_if_absent(spark, f"{work}/{MASTER_NAMESPACE}/{MASTER_TABLE}", schema, MASTER_KEY, prior,
                                         bucketed)
    master.add_columns(schema)
    return master


def notices(spark: SparkSession, work: str) -> Notices:
    """The deletion and location notices that every load into the master under ``work`` honours."""
    table = lambda name, schema, key: KeyedTable.create_if_absent(spark, f"{work}/{MASTER_NAMESPACE}/{name}", schema, [key])
    return Notices(table("withdrawn", WITHDRAWN, "tweetid"), table("scrubbed", SCRUBBED, "userid"))


def rejects_folder(work: str) -> str:
    return f"{work}/{MASTER_NAMESPACE}/{MASTER_TABLE}_rejects"


def start_archive(spark: SparkSession, topic_path: str, work: str, material: DataFrame = None,
                  topic: str = POSTS_TOPIC, fmt: str = "parquet", options: dict = None,
                  max_files_per_trigger: int = None, after_write=None, trigger: str = None, new_fields: tuple = (),
                  follow_up=None):
    """Start (or resume) the archive stream into the master under ``work``.

    Deletion and location notices (see ``plans.corrections``) hold for all that is loaded.  ``new_fields`` names text
    fields that payloads may have besides the post's own; the master gains a column for each.

    Returns (master table, running query).  With a processing-time
    ``trigger`` the query keeps archiving until stopped; with none it stops by
    itself once the available input is consumed.
    """
    schema = StructType([*MASTER.fields, *(StructField(f.lower(), StringType()) for f in new_fields)])
    master = provision_master(spark, work, material, schema)
    stream = decode_messages(topic_stream(spark, topic_path, topic, fmt, options, max_files_per_trigger),
                             "partition", "offset", "timestamp", "value", new_fields=new_fields)
    handler = archive_handler(master, rejects_folder(work), notices(spark, work), after_write, follow_up)
    return master, start_foreach_batch(stream, handler, f"{work}/checkpoints/archive", trigger)


def archive_topic(spark: SparkSession, topic_path: str, work: str, material: DataFrame = None,
                  topic: str = POSTS_TOPIC, fmt: str = "parquet", options: dict = None,
                  max_files_per_trigger: int = None, after_write=None, new_fields: tuple = ()) -> KeyedTable:
    """Run (or resume) the archive stream from ``topic_path`` into the master under ``work``.

    The checkpoint, master and rejects all live under ``work``; running again
    with the same ``work`` resumes from committed progress.
    """
    master, query = start_archive(spark, topic_path, work, material, topic, fmt, options,
                                  max_files_per_trigger, after_write, new_fields=new_fields)
    run_until_drained(query)
    return master


def archive_topic_to_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the posts topic from the earliest offset into the master table.

    Valid payloads upsert whole rows (latest write per key wins), invalid ones
    are quarantined with their position and reason.  Returns the master.
    """
    work = run_dir(spark, "archive")
    master = archive_topic(spark, table_path(source_dir, "topic_messages"), work,
                           read_table(spark, source_dir, "material"))
    return master.read()


def friend_threshold_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master rows above 500 friends as (userid, createdat, friendscount), not deduplicated."""
    return _threshold(read_table(spark, source_dir, "material"))


def latest_friendcount_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each author's most recent friend count: the row with the greatest createdat
    (ties: the greatest count); rows with null user or count are ignored."""
    material = read_table(spark, source_dir, "material")
    latest = (material.where(F.col("userid").isNotNull() & F.col("friendscount").isNotNull())
              .groupBy("userid")
              .agg(F.max(F.struct("createdat", "friendscount")).alias("m")))
    return latest.select("userid", "m.createdat", "m.friendscount")


def master_writes(writes: DataFrame, material: DataFrame) -> DataFrame:
    """All writes of the master with their order: the rows from before, then the topic's valid ones."""
    order = write_order(1, "timestamp", "partition", "offset")
    return material.select(*MASTER_COLUMNS, write_order(0).alias(ORDER)).unionByName(
        writes.select(*MASTER_COLUMNS, order.alias(ORDER)))


def latest_valid_writes(spark, source_dir):
    """Latest valid write per master key with its write count."""
    decoded = decode_messages(topic_messages(spark, source_dir), "partition", "offset", "timestamp")
    valid = decoded.where(F.col("reason").isNull())
    order = write_order(1, "timestamp", "partition", "offset")
    values = [c for c in MASTER_COLUMNS if c not in MASTER_KEY]
    return (valid.groupBy(*MASTER_KEY)
            .agg(F.count(F.lit(1)).alias("writes"),
                 F.max(F.struct(order.alias("o"), F.struct(*values).alias("v"))).alias("last"))
            .select(*MASTER_KEY, "writes", *[F.col(f"last.v.{c}").alias(c) for c in values], F.col("last.o").alias(ORDER)))


def _prior_rows(spark, source_dir):
    """One material row per key (rows sharing a key are copies)."""
    material = read_table(spark, source_dir, "material")
    values = [c for c in MASTER_COLUMNS if c not in MASTER_KEY]
    return (material.groupBy(*MASTER_KEY).agg(F.max(F.struct(*values)).alias("p"))
            .select(*MASTER_KEY, *[F.col(f"p.{c}").alias(c) for c in values]))


def archive_merge_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each key the topic writes: insert, update or unchanged, and its write count."""
    final = latest_valid_writes(spark, source_dir)
    prior = _prior_rows(spark, source_dir)
    values = [c for c in MASTER_COLUMNS if c not in MASTER_KEY]
    p = prior.select(*MASTER_KEY, F.struct(*values).alias("prior"), F.lit(True).alias("in_prior"))
    joined = final.select(*MASTER_KEY, "writes", F.struct(*values).alias("final")).join(p, MASTER_KEY, "left")
    action = (F.when(F.col("in_prior").isNull(), F.lit("insert"))
              .when(F.col("final").eqNullSafe(F.col("prior")), F.lit("unchanged"))
              .otherwise(F.lit("update")))
    return joined.select(*MASTER_KEY, action.alias("action"), "writes")


def column_subset_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write only (tweetid, createdat, friendscount) of the latest valid writes.

    Stored keys keep userid, tweetusername and countryname; new keys get null
    there.  The rows written are completed from the master, which is bucketed by its key,
    so only the updates are shuffled.
    """
    master = provision_master(spark, run_dir(spark, "subset-upsert"), read_table(spark, source_dir, "material"))
    updates = latest_valid_writes(spark, source_dir).select(*MASTER_KEY, "friendscount", ORDER)
    master.write(updates.join(master.read().drop("friendscount"), MASTER_KEY, "left"))
    return master.read()


def create_master_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provision master_dataset.material from its column spec, load the material,
    provision again (a no-op on existing data) and read the table back."""
    work = run_dir(spark, "provision")
    master = provision_master(spark, work)
    master.write(read_table(spark, source_dir, "material").withColumn(ORDER, write_order(0)))
    again = provision_master(spark, work)
    return again.read()


def master_by_created_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master written partitioned by UTC creation day, read back.

    A read filtered on created_day prunes to that day's folder.  Rows are
    range-partitioned by (day, tweetid) before the write, so each task writes
    one or two days' files and no single task holds a whole busy day.
    """
    out = f"{run_dir(spark, 'master-by-day')}/material"
    material = read_table(spark, source_dir, "material")
    dated = material.withColumn("created_day", millis_to_date(F.col("createdat")))
    (dated.repartitionByRange("created_day", "tweetid")
     .write.mode("overwrite").partitionBy("created_day").parquet(out))
    return spark.read.schema(dated.schema).parquet(out).select(*MASTER_COLUMNS, "created_day")


def republish_master_to_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every master row to a topic folder in the ingest's wire format,
    then read the messages back as (key, value) text."""
    topic_dir = f"{run_dir(spark, 'republish')}/topic"
    posts = master_to_posts(read_table(spark, source_dir, "material"))
    messages = post_messages(posts).withColumn("received_at", F.current_timestamp())
    topic_records(messages, F.lit(POSTS_TOPIC)).write.mode("errorifexists").parquet(topic_dir)
    return (spark.read.schema(TOPIC_RECORD).parquet(topic_dir)
            .select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")))


def master_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the posts topic into the master, then keep only the latest write of each key.

    The master keeps every write until then.  Returns the compacted master, which equals the
    master before.
    """
    work = run_dir(spark, "compaction")
    table = archive_topic(spark, table_path(source_dir, "topic_messages"), work,
                          read_table(spark, source_dir, "material"))
    table.compact()
    return table.read()


def load_master_with_new_column(spark: SparkSession, source_dir: str, new_fields: tuple = ("lang",)) -> DataFrame:
    """Load the topic into a master of six columns once the feed sends further text fields.

    The master gains a column for each new field; stored rows have null there.
    Payloads with any other unknown field are quarantined as before.
    """
    work = run_dir(spark, "new-column")
    provision_master(spark, work, read_table(spark, source_dir, "material"))
    return archive_topic(spark, table_path(source_dir, "topic_messages"), work, new_fields=new_fields).read()
