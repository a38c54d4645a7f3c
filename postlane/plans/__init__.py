"""Runnable jobs.  Each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds the landed tables as ``<name>.parquet``.  Jobs that write
(topic folders, keyed tables, stream checkpoints) do so under a fresh folder of
the session's shared state root and return what they wrote, read back.
"""
