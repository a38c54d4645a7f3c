"""Streaming sources: the landed status feed and the message topic.

Both are read with a declared schema.  Landed data is read as files; the topic
is either a Kafka topic (``fmt="kafka"`` with the usual ``kafka.*`` options) or
a folder of files holding the same columns a Kafka source delivers, which is
how the jobs run where no broker is reachable.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane import schemas

EARLIEST, LATEST = "earliest", "latest"


def as_stream_path(path: str) -> str:
    """A path that a file stream accepts for a landed table, which may be one file or a folder.

    File streams require a folder; a glob whose last character is bracketed
    matches exactly the given path, file or folder.  Other paths are folders and stay as
    they are: only then does a stream follow the commit log of the stream that fills them.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]" if path.endswith(".parquet") and "*" not in path else path


def status_stream(spark: SparkSession, path: str, max_files_per_trigger: int = None) -> DataFrame:
    """Landed statuses as a stream of files with the declared nested schema."""
    reader = spark.readStream.schema(schemas.STATUS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_stream_path(path))


def first_start(spark: SparkSession, folder: str, moment: datetime) -> Column:
    """The moment recorded in ``folder``; the first call records ``moment``."""
    row = spark.range(1).select(F.unix_micros(F.lit(moment)).alias("micros"))
    row.write.mode("ignore").parquet(folder)
    read = lambda: spark.read.schema("micros bigint").parquet(folder).first()
    if read() is None:  # an earlier start failed while it wrote
        row.write.mode("overwrite").parquet(folder)
    return F.timestamp_micros(F.lit(read()["micros"]))


def topic_stream(spark: SparkSession, path: str = None, topic: str = schemas.POSTS_TOPIC,
                 fmt: str = "parquet", options: dict = None, max_files_per_trigger: int = None,
                 max_offsets_per_trigger: int = None, starting: str | datetime = EARLIEST,
                 start_dir: str = None) -> DataFrame:
    """Records of one topic as a stream.

    ``starting`` is where the first start begins: at the earliest message, at those that
    arrive from now on (latest), or at those with a broker time from the given moment on.  A
    restart goes on from its checkpoint, so nothing that arrived in between is skipped.  For Kafka the
    checkpoint knows where that is; for a topic folder the moment of the first start is kept
    in ``start_dir``, which belongs beside the checkpoint.

    For Kafka, ``options`` carries the connection settings, and
    ``max_offsets_per_trigger`` caps a micro-batch.  For a topic folder, the
    files are read with the Kafka record schema and ``max_files_per_trigger``
    caps a micro-batch.
    """
    options = dict(options or {})
    if fmt == "kafka":
        position = (("startingOffsets", starting) if isinstance(starting, str)
                    else ("startingTimestamp", str(int(starting.timestamp() * 1000))))
        reader = spark.readStream.format("kafka").option(*position).options(**options).option("subscribe", topic)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(schemas.TOPIC_RECORD).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.format(fmt).load(as_stream_path(path)).where(F.col("topic") == F.lit(topic))
    if starting == EARLIEST:
        return records
    if start_dir is None:
        raise ValueError("a topic folder needs start_dir to start anywhere but at its earliest message")
    moment = datetime.now(timezone.utc) if starting == LATEST else starting
    return records.where(F.col("timestamp") >= first_start(spark, start_dir, moment))
