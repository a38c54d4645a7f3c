"""Friend-count views: batch refresh and rebuild, realtime stream, and checks
that compare the views with the master."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postlane.functions.text import millis_to_date
from postlane.operators.records import decode_messages, friend_threshold_rows, valid_writes, view_rows_written
from postlane.operators.upsert import ORDER, latest_per_key, write_order
from postlane.plans.master import master_writes, provision_master, start_archive
from postlane.schemas import FRIEND_THRESHOLD, MASTER_KEY, VIEW, VIEW_COLUMNS, VIEW_KEY
from postlane.session import run_dir
from postlane.sinks.keyed_table import KeyedTable
from postlane.sources.streams import EARLIEST, topic_stream
from postlane.sources.tables import read_table, table_path, topic_messages
from postlane.streaming.handlers import resolve_handler
from postlane.streaming.realtime import PREVIEW_ROWS, realtime_view_handler
from postlane.streaming.runner import REALTIME_TRIGGER, run_until_drained, start_foreach_batch

# Handler that turns decoded messages into writes of the realtime view, unless the setting names another.
VIEW_HANDLER = "postlane.streaming.handlers:friend_count_writes"
VIEW_HANDLER_SETTING = "postlane.view.handler"
# When the realtime view's stream first started on a topic that already held messages.
VIEW_STARTED_AT = datetime(2026, 3, 16, tzinfo=timezone.utc)
# When the batch view that the serving layer reads was last refreshed.
REFRESHED_AT = datetime(2026, 3, 16, tzinfo=timezone.utc)


# Expected-result SQL (DuckDB dialect) over the landed tables registered as views
# under their table names.  Each *_SQL text returns the rows of the job of the
# same name; the tests run it and compare.

# Where master rows share (userid, createdat) the view keeps the greatest count.
BATCH_VIEW_REBUILD_SQL = """
    SELECT userid, createdat, max(friendscount) AS friendscount
    FROM material
    WHERE friendscount > 500 AND userid IS NOT NULL
    GROUP BY userid, createdat
"""

ACTIVITY = "countryname string, posts bigint, authors bigint, posts_above_500 bigint, created_day date"

PREVIEW_VIEW_ROWS_SQL = BATCH_VIEW_REBUILD_SQL + " ORDER BY userid, createdat LIMIT 20"

BATCH_FRIENDCOUNT_VIEW_SQL = f"""
    WITH fresh AS ({BATCH_VIEW_REBUILD_SQL})
    SELECT userid, createdat, friendscount FROM fresh
    UNION ALL
    SELECT DISTINCT v.userid, v.createdat, v.friendscount FROM friendcount_view v
    WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.userid = v.userid AND f.createdat = v.createdat)
"""

STALE_VIEW_ROWS_SQL = """
    SELECT v.userid, v.createdat, v.friendscount,
           CASE WHEN count(m.userid) = 0 THEN 'no_master_row'
                WHEN count(*) FILTER (WHERE m.friendscount > 500) = 0 THEN 'at_or_below_500'
                ELSE 'value_changed' END AS reason
    FROM (SELECT DISTINCT * FROM friendcount_view) v
    LEFT JOIN material m ON m.userid = v.userid AND m.createdat = v.createdat
    GROUP BY v.userid, v.createdat, v.friendscount
    HAVING count(*) FILTER (WHERE m.friendscount > 500 AND m.friendscount = v.friendscount) = 0
"""


def view_table(spark: SparkSession, root: str, prior: DataFrame = None) -> KeyedTable:
    """Create a friend-count view table (if absent) starting from its prior state."""
    return KeyedTable.create_if_absent(spark, root, VIEW, VIEW_KEY, prior)


def master_view_rows(master: DataFrame, threshold: int = FRIEND_THRESHOLD) -> DataFrame:
    """The batch view's rows: one per (userid, createdat) of master rows above the
    threshold with a user id; where rows share a key, one of their counts."""
    rows = friend_threshold_rows(master.where(F.col("userid").isNotNull()), threshold)
    return latest_per_key(rows.withColumn(ORDER, F.col("friendscount")), VIEW_KEY)


def refresh_batch_view(view: KeyedTable, master: DataFrame, threshold: int = FRIEND_THRESHOLD) -> None:
    """Upsert the master's rows above the threshold into the view.

    Only (userid, createdat, friendscount) is written; view rows the master
    does not write keep their values.  Each refresh is newer than the one before.
    """
    view.write(master_view_rows(master, threshold).withColumn(ORDER, write_order(1, F.current_timestamp())))


def batch_friendcount_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-runnable batch refresh of the friend-count view from the whole master."""
    view = view_table(spark, f"{run_dir(spark, 'batch-view')}/batch_view/friendcountview",
                      read_table(spark, source_dir, "friendcount_view"))
    refresh_batch_view(view, read_table(spark, source_dir, "material"))
    return view.read()


def batch_view_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full rebuild of the batch view: exactly the master's rows above 500.

    The new view is written beside the current one and takes its name once complete.
    """
    view = view_table(spark, f"{run_dir(spark, 'view-rebuild')}/batch_view/friendcountview")
    view.replace(master_view_rows(read_table(spark, source_dir, "material")))
    return view.read()


def preview_view_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """First 20 rows of the rebuilt batch view by key; printed untruncated with its schema."""
    rows = master_view_rows(read_table(spark, source_dir, "material"))
    first = rows.orderBy(*VIEW_KEY).limit(PREVIEW_ROWS)
    first.printSchema()
    first.show(PREVIEW_ROWS, truncate=False)
    return first


def stale_view_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """View rows the master no longer supports, with the reason.

    Master rows are first reduced to one row per (userid, createdat,
    friendscount) with a count, combined map-side, so a key with many copies
    ships a handful of rows into the join instead of all of them.
    """
    view = read_table(spark, source_dir, "friendcount_view")
    values = (read_table(spark, source_dir, "material")
              .groupBy(*VIEW_KEY, F.col("friendscount").alias("m_fc"))
              .agg(F.count(F.lit(1)).alias("m_rows")))
    joined = view.join(values, VIEW_KEY, "left")
    above = F.col("m_fc") > F.lit(FRIEND_THRESHOLD)
    flags = (joined.groupBy(*VIEW_KEY, "friendscount")
             .agg(F.coalesce(F.sum("m_rows"), F.lit(0)).alias("rows"),
                  F.count_if(above).alias("above"),
                  F.count_if(above & (F.col("m_fc") == F.col("friendscount"))).alias("equal")))
    reason = (F.when(F.col("rows") == 0, F.lit("no_master_row"))
              .when(F.col("above") == 0, F.lit("at_or_below_500"))
              .when(F.col("equal") == 0, F.lit("value_changed")))
    return (flags.select(*VIEW_COLUMNS, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def start_realtime_view(spark: SparkSession, topic_path: str, work: str, prior: DataFrame = None,
                        fmt: str = "parquet", options: dict = None, trigger: str = REALTIME_TRIGGER,
                        max_files_per_trigger: int = None, after_write=None, starting: str | datetime = EARLIEST,
                        preview_dir: str = None):
    """Start (or resume) the realtime view stream; returns (view, running query).

    For a long-running service: the query keeps consuming the topic every
    ``trigger`` until stopped.  State lives under ``work``.

    ``starting`` (earliest, latest or a moment) holds for the first start only; a restart goes
    on where the stream stopped.  The session setting ``postlane.view.handler`` may name another
    handler for the decoded messages: a function that returns the view's columns and ``_order``.
    With ``preview_dir`` up to 20 rows of every micro-batch are printed and kept there.
    """
    view = view_table(spark, f"{work}/realtime_view/friendcountview", prior)
    stream = topic_stream(spark, topic_path, fmt=fmt, options=options, max_files_per_trigger=max_files_per_trigger,
                          starting=starting, start_dir=f"{work}/checkpoints/realtime-start")
    writes = decode_messages(stream, "partition", "offset", "timestamp").transform(
        resolve_handler(spark.conf.get(VIEW_HANDLER_SETTING, None) or VIEW_HANDLER))
    handler = realtime_view_handler(view, after_write, preview_dir)
    return view, start_foreach_batch(writes, handler, f"{work}/checkpoints/realtime", trigger)


def realtime_view(spark: SparkSession, topic_path: str, work: str, prior: DataFrame = None,
                  fmt: str = "parquet", options: dict = None, trigger: str = REALTIME_TRIGGER,
                  max_files_per_trigger: int = None, after_write=None, starting: str | datetime = EARLIEST,
                  preview_dir: str = None) -> KeyedTable:
    """Run (or resume) the realtime view stream until the topic is drained, then stop."""
    view, query = start_realtime_view(spark, topic_path, work, prior, fmt, options, trigger,
                                      max_files_per_trigger, after_write, starting, preview_dir)
    run_until_drained(query)
    return view


def realtime_view_from_latest(spark: SparkSession, source_dir: str, started_at: datetime = VIEW_STARTED_AT) -> DataFrame:
    """The realtime view of a stream that first started on a topic with history.

    Only messages that arrived after ``started_at`` reach the view; its other rows stay as they were.
    """
    view = realtime_view(spark, table_path(source_dir, "topic_messages"), run_dir(spark, "view-from-latest"),
                         read_table(spark, source_dir, "friendcount_view"), starting=started_at)
    return view.read()


def preview_micro_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 20 whole rows of every micro-batch that the realtime view writes, with its number.

    They are also printed, with their schema, while the stream runs.
    """
    work = run_dir(spark, "batch-preview")
    realtime_view(spark, table_path(source_dir, "topic_messages"), work, preview_dir=f"{work}/preview")
    return spark.read.schema(StructType([*VIEW.fields, StructField("batch_id", LongType())])).parquet(f"{work}/preview")


def country_activity(master: DataFrame) -> DataFrame:
    """Posts, authors and posts above the friend threshold per UTC day of creation and country."""
    above = F.count_if(F.col("friendscount") > FRIEND_THRESHOLD)
    return (master.groupBy(millis_to_date(F.col("createdat")).alias("created_day"), "countryname")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("userid").alias("authors"), above.alias("posts_above_500")))


def refresh_activity(master: KeyedTable, folder: str, days: DataFrame = None) -> None:
    """Writes the activity view of the given days (``created_day``), or of all, in place of what it held for them.

    A post keeps its day whatever a correction changes, so no other day needs a look.
    """
    rows = master.read()
    if days is not None:
        rows = rows.join(days, millis_to_date(F.col("createdat")) == F.col("created_day"), "left_semi")
    (country_activity(rows).repartition("created_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("created_day").parquet(folder))


def country_activity_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity per day and country, kept up to date with the master after every micro-batch of the topic."""
    work = run_dir(spark, "country-activity")
    folder, master = f"{work}/activity", provision_master(spark, work, read_table(spark, source_dir, "material"))
    refresh_activity(master, folder)

    def follow_up(batch: DataFrame) -> None:
        written = batch.where("reason IS NULL").select(millis_to_date(F.col("createdat")).alias("created_day")).distinct()
        refresh_activity(master, folder, written)

    run_until_drained(start_archive(spark, table_path(source_dir, "topic_messages"), work, follow_up=follow_up)[1])
    return spark.read.schema(ACTIVITY).parquet(folder).select("created_day", "countryname", "posts", "authors", "posts_above_500")


def realtime_friendcount_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the posts topic in 10-second micro-batches into the realtime view."""
    work = run_dir(spark, "realtime-view")
    view = realtime_view(spark, table_path(source_dir, "topic_messages"), work,
                         read_table(spark, source_dir, "friendcount_view"))
    return view.read()


def stream_batch_view_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys where the realtime view (from the topic) and the batch view (from the
    archived master) disagree, with each side's friend count."""
    decoded, path = valid_writes(topic_messages(spark, source_dir)), f"{run_dir(spark, 'view-diff')}/writes"
    decoded.write.parquet(path)  # both sides read the payloads decoded once
    writes = spark.read.schema(decoded.schema).parquet(path)
    realtime = latest_per_key(view_rows_written(writes), VIEW_KEY)
    batch = master_view_rows(latest_per_key(master_writes(writes, read_table(spark, source_dir, "material")), MASTER_KEY))
    r = realtime.select(*VIEW_KEY, F.col("friendscount").alias("realtime_friendscount"))
    b = batch.select(*VIEW_KEY, F.col("friendscount").alias("batch_friendscount"))
    return (r.join(b, VIEW_KEY, "full_outer")
            .where(~F.col("realtime_friendscount").eqNullSafe(F.col("batch_friendscount"))))


def serve_friendcount_view(spark: SparkSession, source_dir: str, refreshed_at: datetime = REFRESHED_AT) -> DataFrame:
    """What readers of the friend counts see: the batch view as of its last refresh, overlaid with
    the realtime view of all messages since then; `source` names the view that a row is from."""
    messages, since = topic_messages(spark, source_dir), F.col("timestamp") >= F.lit(refreshed_at)
    material = read_table(spark, source_dir, "material")
    batch = master_view_rows(latest_per_key(master_writes(valid_writes(messages.where(~since)), material), MASTER_KEY))
    realtime = latest_per_key(view_rows_written(valid_writes(messages.where(since))), VIEW_KEY)
    both = batch.withColumns({"source": F.lit("batch"), ORDER: F.lit(0)}).unionByName(
        realtime.withColumns({"source": F.lit("realtime"), ORDER: F.lit(1)}))
    return latest_per_key(both, VIEW_KEY)
