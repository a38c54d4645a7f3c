"""Writers: keyed tables, topic folders and per-batch outputs."""
