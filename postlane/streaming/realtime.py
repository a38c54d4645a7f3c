"""Topic -> realtime friend-count view, in micro-batches.

A handler, named in configuration, turns the decoded messages into writes of the view; the
built-in one keeps valid payloads above the threshold.  Each micro-batch upserts its writes
with their order, and the view shows the latest write per (userid, createdat).  Payloads at
or below the threshold write nothing, so they never delete or lower a view row.
"""

from pyspark.sql import DataFrame

from postlane.sinks.keyed_table import KeyedTable
from postlane.streaming.runner import BatchHook, write_batch_output

PREVIEW_ROWS = 20


def preview(rows: DataFrame, folder: str, batch_id: int, most: int = PREVIEW_ROWS) -> None:
    """Prints the schema and up to ``most`` whole rows of a micro-batch, and keeps them in ``folder``."""
    write_batch_output(rows.limit(most), folder, batch_id)
    rows.printSchema()
    rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/batch_id={batch_id}").show(most, truncate=False)


def realtime_view_handler(view: KeyedTable, after_write: BatchHook = None, preview_dir: str = None):
    """foreachBatch handler upserting a micro-batch's writes into ``view``, after a preview if asked for."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if preview_dir:
            preview(batch.select(*view.schema.fieldNames()), preview_dir, batch_id)
        view.write(batch)
        if after_write is not None:
            after_write(batch_id)
    return handle
