"""Jobs over the captured message topic: payload decoding, quarantine and
topic bookkeeping."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from postlane.functions.payloads import (payload_text, with_field_text, with_json_shape, with_parse_report,
                                         with_wire_user_name)
from postlane.functions.text import epoch_millis, millis_to_date
from postlane.operators.records import decode_messages, message_rejects, valid_writes
from postlane.session import run_dir
from postlane.sources.tables import read_table, topic_messages

# Expected-result SQL (DuckDB dialect) over the landed tables registered as views
# under their table names.  Each *_SQL text returns the rows of the job of the
# same name; the tests run it and compare.

TOPIC_PARTITION_PROGRESS_SQL = """
    SELECT topic, "partition", CAST(count(*) AS BIGINT) AS messages, min("offset") AS first_offset,
           max("offset") AS last_offset, max("offset") + 1 AS next_offset, max("timestamp") AS last_timestamp
    FROM topic_messages
    GROUP BY topic, "partition"
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
    SELECT decode(value) AS payload, CAST(count(*) AS BIGINT) AS copies,
           CAST(count(DISTINCT "partition") AS BIGINT) AS partitions
    FROM topic_messages
    WHERE topic = 'tweet_spark' AND value IS NOT NULL AND octet_length(value) > 0
    GROUP BY value
    HAVING count(*) >= 2
"""

MESSAGE_PAYLOAD_TEXT_SQL = """
    SELECT decode(value) AS value FROM topic_messages WHERE topic = 'tweet_spark'
"""


def message_payload_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payloads of the posts topic as UTF-8 text, keys dropped, repeats kept."""
    return topic_messages(spark, source_dir).select(payload_text(F.col("value")).alias("value"))


def decode_json_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every posts-topic payload decoded against the master schema, with a reason
    for each one that cannot be stored (null for valid payloads)."""
    return decode_messages(topic_messages(spark, source_dir), "partition", "offset")


def archive_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of undecodable payloads: partition, offset, payload, reason.

    Written as a table of its own, and returned as read back.
    """
    out = f"{run_dir(spark, 'archive-rejects')}/rejects"
    message_rejects(topic_messages(spark, source_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def rejects_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of quarantined messages per rejection reason."""
    return (message_rejects(topic_messages(spark, source_dir))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("messages")))


def parse_json_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each payload is one JSON value, and its top-level field names."""
    msgs = topic_messages(spark, source_dir).select("partition", "offset", "value")
    return with_parse_report(msgs).select("partition", "offset", "parsed", "fields")


def extract_field_or_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """countryName of each payload as text; '' when absent, null when JSON null."""
    msgs = topic_messages(spark, source_dir).select("partition", "offset", "value")
    return with_field_text(msgs, "countryName", name="country_text").select("partition", "offset", "country_text")


def unescape_user_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """User names of valid payloads as carried and with doubled apostrophes undone."""
    msgs = with_wire_user_name(topic_messages(spark, source_dir).select("partition", "offset", "value"))
    decoded = decode_messages(msgs, "partition", "offset", "wire_name")
    return (decoded.where(F.col("reason").isNull())
            .select("partition", "offset", "wire_name", F.col("tweetusername").alias("name")))


def _struct_ddl(kind: str) -> str:
    """A variant's schema in the words of a column type; fields that are always null become text."""
    words = {"OBJECT<": "STRUCT<", "VOID": "STRING"}
    return re.sub(r"`(?:[^`]|``)*`|(?<![^ <])(?:OBJECT<|VOID(?=[,>]))", lambda m: words.get(m[0], m[0]), kind)


def _distinct_names(fields: list) -> list:
    """Field names that differ in more than case; repeats get a suffix."""
    names = []
    for name in (f.name for f in fields):
        while name.lower() in {n.lower() for n in names}:
            name += "_2"
        names.append(name)
    return names


def decode_inferred(records: DataFrame) -> DataFrame:
    """Position of every topic record, and its payload in columns of a schema inferred over all payloads.

    One aggregation merges the schemas of all parsed objects, and one cast decodes them by
    it.  Scalars keep their inferred type; anything mixed or nested becomes JSON text.
    Payloads that are not one JSON object keep their text in ``_corrupt_record``.
    """
    is_obj = F.col("_wf") & F.col("_keys").isNotNull()
    parsed = with_json_shape(records, "value").select(
        "partition", "offset", F.when(is_obj, F.col("_tree")).alias("tree"), F.when(~is_obj, F.col("_txt")).alias("_corrupt_record"))
    kind = parsed.agg(F.schema_of_variant_agg("tree")).first()[0]
    if not kind.startswith("OBJECT<"):
        return parsed.select("partition", "offset", "_corrupt_record")
    decoded = parsed.withColumn("tree", F.try_variant_get("tree", "$", _struct_ddl(kind)))
    fields = decoded.schema["tree"].dataType.fields
    named = StructType([StructField(n, f.dataType) for n, f in zip(_distinct_names(fields), fields)])
    columns = [F.to_json(f"tree.`{f.name.replace('`', '``')}`").alias(f.name)
               if isinstance(f.dataType, (VariantType, StructType, ArrayType)) else F.col(f"tree.`{f.name.replace('`', '``')}`")
               for f in named.fields]
    return decoded.withColumn("tree", F.col("tree").cast(named)).select("partition", "offset", *columns, "_corrupt_record")


def decode_json_inferred(spark: SparkSession, source_dir: str) -> DataFrame:
    """The posts topic decoded by one schema that its own payloads give."""
    return decode_inferred(topic_messages(spark, source_dir))


def archive_rejects_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many messages were quarantined per UTC day of their broker time, and for which reason."""
    decoded = decode_messages(topic_messages(spark, source_dir), "timestamp")
    day = millis_to_date(epoch_millis(F.col("timestamp")))
    return (decoded.where(F.col("reason").isNotNull()).groupBy(day.alias("broker_day"), "reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def topic_partition_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (topic, partition): count, offset range, next offset, latest broker time."""
    return (read_table(spark, source_dir, "topic_messages")
            .groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"), F.max("timestamp").alias("last_timestamp"))
            .select("topic", "partition", "messages", "first_offset", "last_offset",
                    (F.col("last_offset") + 1).alias("next_offset"), "last_timestamp"))


def _partition_count(msgs: DataFrame) -> Column:
    """Aggregate: in how many distinct partitions a group of ``msgs`` sits.

    A distinct count shuffles every group once more.  Where the partition numbers lie
    within 64 of each other, one flag bit for each gives the same count in the shuffle
    and the memory that plain counts need.
    """
    first, last = msgs.agg(F.min("partition"), F.max("partition")).first()
    if first is None or last - first >= 64:
        return F.count_distinct("partition")
    flag = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("partition") - F.lit(first))
    return F.coalesce(F.bit_count(F.bit_or(flag)), F.lit(0)).cast("bigint")


def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payloads (byte for byte) delivered more than once, with copies and partitions."""
    msgs = topic_messages(spark, source_dir)
    return (msgs.where(F.col("value").isNotNull() & (F.length("value") > 0))
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), _partition_count(msgs).alias("partitions"))
            .where(F.col("copies") >= 2)
            .select(payload_text(F.col("value")).alias("payload"), "copies", "partitions"))


def master_write_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per master key: valid writes on the topic, first and last friend count,
    and whether any two writes differ."""
    writes = valid_writes(topic_messages(spark, source_dir))
    order = F.struct("timestamp", "partition", "offset")
    row = F.struct("userid", "tweetusername", "countryname", "friendscount")
    agg = (writes.groupBy("tweetid", "createdat")
           .agg(F.count(F.lit(1)).alias("writes"),
                F.min(F.struct(order.alias("o"), F.col("friendscount").alias("f"))).alias("first"),
                F.max(F.struct(order.alias("o"), F.col("friendscount").alias("f"))).alias("last"),
                F.min(row).alias("lo"), F.max(row).alias("hi")))
    return agg.select("tweetid", "createdat", "writes",
                      F.col("first.f").alias("first_friendscount"),
                      F.col("last.f").alias("last_friendscount"),
                      (~F.col("lo").eqNullSafe(F.col("hi"))).alias("changed"))
