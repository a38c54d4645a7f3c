"""User stream handlers named in configuration.

A handler is a function DataFrame -> DataFrame applied to the stream of
decoded messages; it is named as "package.module:function" (or with a final
dot instead of the colon) so that a deployment can swap it without code
changes.
"""

import importlib
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlane.operators.records import view_rows_written
from postlane.schemas import FRIEND_THRESHOLD, VIEW_COLUMNS


def resolve_handler(name: str) -> Callable[[DataFrame], DataFrame]:
    module, _, attr = name.partition(":") if ":" in name else name.rpartition(".")
    fn = getattr(importlib.import_module(module), attr)
    if not callable(fn):
        raise TypeError(f"stream handler {name!r} is not callable")
    return fn


def friend_count_rows(decoded: DataFrame) -> DataFrame:
    """Default handler: friend-count view rows of valid decoded payloads."""
    return (decoded.where(F.col("reason").isNull() & (F.col("friendscount") > F.lit(FRIEND_THRESHOLD)))
            .select(*VIEW_COLUMNS))


def friend_count_writes(decoded: DataFrame) -> DataFrame:
    """Handler of the realtime view: its rows, each with its write order."""
    return view_rows_written(decoded.where(F.col("reason").isNull()))
