"""Starting streams and running them until the available input is consumed."""

from typing import Callable, Optional

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Micro-batch interval of the realtime jobs.
REALTIME_TRIGGER = "10 seconds"

BatchHook = Optional[Callable[[int], None]]


def start_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        trigger: str = None, name: str = None) -> StreamingQuery:
    """Start ``handler`` on every micro-batch.

    ``trigger`` is a processing-time interval such as "10 seconds"; None
    processes everything available now (possibly in several capped batches)
    and then stops.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def start_append(stream: DataFrame, path: str, checkpoint: str, trigger: str = None, fmt: str = "parquet",
                 options: dict = None) -> StreamingQuery:
    """Start a stream that appends its rows through one of Spark's own sinks.

    A file sink keeps a log of committed files beside them, which makes a batch that is
    written again after a failure appear once.  ``trigger`` is as above.
    """
    writer = stream.writeStream.format(fmt).options(**dict(options or {})).option("checkpointLocation", checkpoint)
    if path:
        writer = writer.option("path", path)
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def run_until_drained(query: StreamingQuery, timeout_s: float = 3600) -> None:
    """Wait until the query has consumed all available input, then stop it.

    A failure inside a micro-batch is raised here.
    """
    try:
        if query.isActive:
            query.processAllAvailable()
    finally:
        if query.isActive:
            query.stop()
    query.awaitTermination(timeout_s)
    err = query.exception()
    if err is not None:
        raise err


def write_batch_output(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's output as ``folder/batch_id=N``, replacing a replay."""
    df.write.mode("overwrite").format(fmt).save(f"{folder}/batch_id={batch_id}")
