"""Keyed tables in Spark's catalog: whole-row upserts, latest write wins.

Parquet has no MERGE and no primary key.  A keyed table therefore keeps every write, each
row with its write order, and a read takes the latest write of each key.  The table is
bucketed by its key, so that reading needs no shuffle; only what is written is shuffled,
once.  A micro-batch that is written again after a failure adds rows that it added before,
which changes nothing.

A bucketed write leaves a file in every bucket that it has rows for.  A table that takes many
small writes is therefore better without buckets: each write adds a file or two, in a time
that doesn't grow with the table, and reading shuffles the rows once.

The catalog knows the columns, and the table's properties name the key.  Its files lie in a
folder of the caller's, so that a session without a lasting catalog finds them again.
"""

import hashlib
import re
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from postlane.operators.upsert import ORDER, latest_per_key, latest_with_order, write_order
from postlane.schemas import WRITE_ORDER

KEY = "postlane.key"
HAS_INITIAL = "postlane.has_initial_rows"


def _ddl(fields: list) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class KeyedTable:
    """Handle on one keyed table of the catalog, by its name."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark, self.name, self.root = spark, name, root

    @classmethod
    def create_if_absent(cls, spark: SparkSession, root: str, schema: StructType, key: list,
                         initial: DataFrame = None, bucketed: bool = True) -> "KeyedTable":
        """The table whose files lie in ``root``, created in a namespace for its parent folder unless it exists.

        ``initial`` (the table as it stood before, e.g. an earlier load) is written into a new
        table, older than any later write.  An existing table keeps its columns, key, buckets and data.
        The number of buckets is that of the session's shuffle partitions, or none unless ``bucketed``.
        """
        folder, _, table = root.rstrip("/").rpartition("/")
        space = re.sub(r"\W", "_", f"{folder.rpartition('/')[2]}_{hashlib.sha256(folder.encode()).hexdigest()[:10]}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{space}` LOCATION {_quoted(folder)}")
        made = cls(spark, f"`{space}`.`{table}`", root.rstrip("/"))
        made._create(made.name, made.root, schema, key,
                     int(spark.conf.get("spark.sql.shuffle.partitions")) if bucketed else None)
        if initial is not None and made._property(HAS_INITIAL) is None:
            made.write(initial if ORDER in initial.columns else initial.withColumn(ORDER, write_order(0)))
            spark.sql(f"ALTER TABLE {made.name} SET TBLPROPERTIES ('{HAS_INITIAL}' = 'true')")
        return made

    def _create(self, name: str, root: str, schema: StructType, key: list, buckets: int | None) -> None:
        fields = [*(f for f in schema.fields if f.name != ORDER), StructField(ORDER, WRITE_ORDER)]
        clustered = f"CLUSTERED BY ({', '.join(f'`{k}`' for k in key)}) INTO {buckets} BUCKETS " if buckets else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(fields)}) USING parquet {clustered}"
                       f"LOCATION {_quoted(root)} TBLPROPERTIES ('{KEY}' = '{','.join(key)}')")

    def _property(self, name: str) -> str:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").where(F.col("key") == name).collect()
        return rows[0]["value"] if rows else None

    @cached_property
    def key(self) -> list:
        return self._property(KEY).split(",")

    def _described(self, name: str, what: str) -> str | None:
        row = self.spark.sql(f"DESCRIBE EXTENDED {name}").where(F.col("col_name") == what).first()
        return row["data_type"] if row else None

    @cached_property
    def _buckets(self) -> int | None:
        buckets = self._described(self.name, "Num Buckets")
        return int(buckets) if buckets else None

    @cached_property
    def _folder(self) -> str:
        return self._described(self.name, "Location")

    def add_columns(self, schema: StructType) -> None:
        """Adds the columns of ``schema`` that the table lacks; stored rows have null there."""
        present = {c.lower() for c in self.spark.table(self.name).columns}
        if new := [f for f in schema.fields if f.name.lower() not in present]:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({_ddl(new)})")

    def _insert(self, rows: DataFrame, name: str, folder: str = None) -> None:
        key, given = self.key, set(rows.columns)

        def column(f):
            value = F.col(f.name).cast(f.dataType) if f.name in given else F.lit(None).cast(f.dataType)
            if f.name in key:
                value = F.coalesce(value, F.raise_error(F.lit(f"{f.name} is a key and can't be null")).cast(f.dataType))
            return value.alias(f.name)

        rows = rows.select(*map(column, self.spark.table(name).schema.fields))
        if self._buckets:
            rows.repartition(self._buckets, *key).write.insertInto(name)
        else:  # an insert by name would list all of the table's files
            rows.write.mode("append").parquet(folder or self._folder)

    def write(self, rows: DataFrame) -> None:
        """Upserts whole rows: those of ``rows``, which carry an ``_order`` column; absent columns become null."""
        self._insert(rows, self.name)

    @property
    def schema(self) -> StructType:
        """The table's columns, without the write order."""
        return StructType([f for f in self.spark.table(self.name).schema.fields if f.name != ORDER])

    def writes(self) -> DataFrame:
        """Every stored write with its order."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def is_untouched(self) -> bool:
        """Whether nothing was ever written; looks at the list of files only."""
        return not self.writes().inputFiles()

    def read(self) -> DataFrame:
        """The table: one row per key, the latest write's whole row."""
        return latest_per_key(self.writes(), self.key)

    def replace(self, rows: DataFrame) -> None:
        """Makes ``rows`` the whole table.

        They are written as a new table, which then takes over the name; the old one stays in
        the catalog under another.  Rows without an ``_order`` column become older than any
        message.  Writes that streams add meanwhile go to the old table, so stop them first.
        """
        mark = uuid.uuid4().hex[:12]
        new, old = (f"{self.name[:-1]}_{word}_{mark}`" for word in ("new", "before"))
        folder = f"{self.root}-{mark}"
        self._create(new, folder, self.spark.table(self.name).schema, self.key, self._buckets)
        self._insert(rows if ORDER in rows.columns else rows.withColumn(ORDER, write_order(0)), new, folder)
        self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {old}")
        self.spark.sql(f"ALTER TABLE {new} RENAME TO {self.name}")
        self.__dict__.pop("_folder", None)

    def compact(self) -> None:
        """Keeps only the latest write of each key, with its order; stop streams that write first."""
        self.replace(latest_with_order(self.writes(), self.key))
