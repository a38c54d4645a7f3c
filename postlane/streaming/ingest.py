"""Landed statuses -> message topic, in one pass over the feed.

Every status received becomes one topic record:

* a status that matches a tracked term or an active box and has a place: the post as keyed
  JSON on the posts topic;
* one that matches but has no place: the whole status as JSON on a topic of its own, from
  where it can be won back;
* any other: a record without topic, key and value, which takes next to no room.  The
  number of records is therefore the number of statuses received.

A record has Kafka's columns: the partition is chosen by the key, and the timestamp is the
time the status was received (the producer's create time); a folder has no
broker to assign offsets, so the offset is null.

Spark's file sink writes the records and logs the files of each committed micro-batch.  All
who read the folder with Spark, a running stream too, follow that log and see each record
once, also when a batch is written again after a failure.  With ``fmt="kafka"`` the records that
have a topic are sent to the broker instead (at least once: the keyed archive absorbs repeats).

Statuses that were won back after a place was found for them come in through a second, internal
feed.  The same stream publishes their posts, so that a topic folder has one writer and one log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlane.operators import filters
from postlane.operators.records import flatten_statuses, post_messages
from postlane.schemas import POSTS_TOPIC, STATUS
from postlane.streaming.runner import start_append

NO_PLACE_TOPIC = f"{POSTS_TOPIC}_{filters.MISSING_PLACE}"
#: Keeps microseconds and the zone of a status's times in JSON.
STATUS_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: Name under which the stream's progress reports the number of statuses received.
RECEIVED = "received"


def topic_records(messages: DataFrame, topic: Column) -> DataFrame:
    """Keyed messages (key, value, received_at) as topic records."""
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        topic.alias("topic"),
        F.col("key").cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.col("received_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def ingest_records(statuses: DataFrame, terms: list, boxes: list) -> DataFrame:
    """One topic record for every status; see the module's description."""
    whole = F.struct(*STATUS.fieldNames()).alias("status")
    flagged = filters.term_or_box_flags(statuses, terms, boxes).withColumn("matched", F.col("by_term") | F.col("by_box"))
    posts = flatten_statuses(flagged, "received_at", "matched", whole)
    messages = post_messages(posts, "received_at", "matched", "status")
    matched, has_place = F.col("matched"), F.col("status.place").isNotNull()
    value = F.when(has_place, F.col("value")).otherwise(F.to_json("status", STATUS_JSON))
    sent = messages.withColumns({"key": F.when(matched, F.col("key")), "value": F.when(matched, value)})
    return topic_records(sent, F.when(matched & has_place, F.lit(POSTS_TOPIC)).when(matched, F.lit(NO_PLACE_TOPIC)))


def won_back_records(statuses: DataFrame) -> DataFrame:
    """Topic records of statuses that matched when they were received, and have a place by now."""
    return topic_records(post_messages(flatten_statuses(statuses, "received_at"), "received_at"), F.lit(POSTS_TOPIC))


def start_publishing(statuses: DataFrame, won_back: DataFrame, terms: list, boxes: list, topic_dir: str, checkpoint: str,
                     trigger: str = None, fmt: str = "parquet", options: dict = None) -> StreamingQuery:
    """Starts the stream that publishes new and won-back statuses to a topic folder or to Kafka."""
    counted = statuses.observe(RECEIVED, F.count(F.lit(1)).alias(RECEIVED))
    records = ingest_records(counted, terms, boxes).union(won_back_records(won_back))
    if fmt == "kafka":
        return start_append(records.where(F.col("topic").isNotNull()).select("key", "value", "topic"), None, checkpoint,
                            trigger, fmt, options)
    return start_append(records, topic_dir, checkpoint, trigger, fmt, options)
