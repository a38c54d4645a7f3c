"""Keyed last-write-wins resolution.

One row per key: the row with the greatest write order wins, which also absorbs
redeliveries (equal writes at different positions).  Resolution is a single
``groupBy(key)`` with a ``max`` over ``struct(order, values)``: Spark combines
map-side first, so a key written many times ships one row per task, and the
shuffle is spread by the key (a hot author spreads over its many keys).  Equal
orders are broken by the values, so the answer never depends on task timing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = "_order"


def write_order(tier: int, ts=None, part=None, off=None):
    """A WRITE_ORDER struct column; missing parts are null (lowest)."""
    def lit_or(c, t):
        return F.lit(None).cast(t) if c is None else (F.col(c) if isinstance(c, str) else c).cast(t)
    return F.struct(F.lit(tier).cast("int").alias("tier"), lit_or(ts, "timestamp").alias("ts"),
                    lit_or(part, "int").alias("part"), lit_or(off, "bigint").alias("off"))


def latest_per_key(writes: DataFrame, key: list, order: str = ORDER) -> DataFrame:
    """Resolve writes to one row per key; output keeps the input column order
    (without the order column)."""
    values = [c for c in writes.columns if c not in key and c != order]
    best = F.max(F.struct(F.col(order).alias("o"), F.struct(*values).alias("v"))).alias("_best")
    out = writes.groupBy(*key).agg(best)
    cols = [c for c in writes.columns if c != order]
    return out.select(*[F.col(c) if c in key else F.col(f"_best.v.{c}").alias(c) for c in cols])


def latest_with_order(writes: DataFrame, key: list, order: str = ORDER) -> DataFrame:
    """Like latest_per_key but keeps the winning order, for further merging."""
    values = [c for c in writes.columns if c not in key and c != order]
    best = F.max(F.struct(F.col(order).alias("o"), F.struct(*values).alias("v"))).alias("_best")
    out = writes.groupBy(*key).agg(best)
    return out.select(*key, *[F.col(f"_best.v.{c}").alias(c) for c in values],
                      F.col("_best.o").alias(order))
