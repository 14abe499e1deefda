"""The results store: keyed Parquet tables with ``INSERT OR REPLACE`` semantics.

Every write makes a new folder ``<table>/version-<number>``. Spark puts its ``_SUCCESS`` mark there last, and readers
take the highest version that has one. So a write that stops part way changes nothing, and no reader sees half
a table. Each table has one writer at a time.

An upsert is one full join of the stored and the incoming rows by key. Stored rows that come again unchanged keep their
load time, so loading the same input twice leaves the table as it was. Key comparisons are null-safe, so a
key holding a null is replaced, not duplicated.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phenoscope.sinks.schema import RESULTS_STORE, TABLES

STAMP = "created_at"
VERSION = "version-"


@contextlib.contextmanager
def _text_partitions(spark: SparkSession):
    """Partition values are read back as text ('250.2' stays '250.2')."""
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of its file system, which need not be local."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def latest_rows(df: DataFrame, keys: Sequence[str], order_col: str | None) -> DataFrame:
    """One row per key: the latest by ``order_col`` (a null comes before all others), or any one when no order is given."""
    if order_col is None:
        return df.dropDuplicates(list(keys))
    others = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*others), F.struct(order_col)).alias("_r")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def enforce(df: DataFrame, not_null: Iterable[str] = (), allowed: dict[str, Sequence[str]] | None = None) -> None:
    """Fail when any row breaks a NOT NULL or IN-list rule; one aggregate job checks all rules."""
    checks = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null]
    for c, values in (allowed or {}).items():
        checks.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values)).alias(f"bad_{c}"))
    if not checks:
        return
    row = df.agg(*checks).first()
    broken = {k: v for k, v in row.asDict().items() if v}
    if broken:
        raise ValueError(f"constraint violations: {broken}")


class Store:
    """Keyed Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _versions(self, table: str) -> list[str]:
        """Names of the table's version folders, finished or not, the newest first."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted((n for n in names if n.startswith(VERSION)), reverse=True)

    def current(self, table: str) -> str | None:
        """Folder of the newest finished version; None before the first."""
        folders = (f"{self.path(table)}/{name}" for name in self._versions(table))
        return next((f for f in folders if _fs_exists(self.spark, f"{f}/_SUCCESS")), None)

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def read(self, table: str, with_stamp: bool = False) -> DataFrame:
        """The stored table; no rows, with its declared columns, when it was never loaded."""
        folder = self.current(table)
        if table in TABLES:
            schema = T.StructType([*TABLES[table].schema.fields, T.StructField(STAMP, T.TimestampType())])
            df = self.spark.read.schema(schema).parquet(folder) if folder else self.spark.createDataFrame([], schema)
            df = df.select(*schema.names)
        elif folder is None:
            raise FileNotFoundError(self.path(table))
        else:
            with _text_partitions(self.spark):
                df = self.spark.read.parquet(folder)
        return df if with_stamp else df.drop(STAMP)

    def create(self) -> None:
        """Every table of the results store that does not exist yet, without rows."""
        for table in RESULTS_STORE:
            if not self.exists(table):
                self.overwrite(table, self.read(table))

    def overwrite(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace the whole table."""
        self._write(table, df.withColumn(STAMP, F.current_timestamp()), partition_by)

    def load(self, table: str, rows: DataFrame, newer_only: bool = False) -> None:
        """Check rows against the rules of a declared table and upsert them by its key."""
        rules = TABLES[table]
        enforce(rows, rules.not_null, rules.allowed)
        self.upsert(table, rows, rules.key, rules.partition_by, rules.order, newer_only)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        order_col: str | None = None,
        newer_only: bool = False,
    ) -> None:
        """Insert or replace ``rows`` by ``keys``.

        With ``newer_only`` a stored row is replaced only by a row whose ``order_col`` is later
        (streams that may deliver old rows after new ones).
        """
        if table in TABLES:
            rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[table].schema.fields])
        new = latest_rows(rows, keys, order_col)
        if self.exists(table):
            new = self._merged(self.read(table, with_stamp=True), new, keys, order_col if newer_only else None)
        else:
            new = new.withColumn(STAMP, F.current_timestamp())
        self._write(table, new, partition_by)

    def _merged(self, old: DataFrame, new: DataFrame, keys: Sequence[str], order_col: str | None) -> DataFrame:
        """One row per key of either side: the new one, unless it is equal or, by ``order_col``, not later."""
        columns = new.columns
        held = old.select(F.struct(*[F.col(c).cast(new.schema[c].dataType).alias(c) for c in columns]).alias("held"), STAMP)
        came = new.select(F.struct(*columns).alias("came"))
        same_key = [F.col(f"held.{k}").eqNullSafe(F.col(f"came.{k}")) for k in keys]
        both = held.join(came, reduce(and_, same_key), "full_outer")
        stays = F.col("came").isNull() | F.col("held").eqNullSafe(F.col("came"))
        if order_col:
            stays |= F.coalesce(F.col(f"held.{order_col}") >= F.col(f"came.{order_col}"), F.lit(False))
        row = both.select(F.when(stays, F.col("held")).otherwise(F.col("came")).alias("row"), F.when(stays, F.col(STAMP)).otherwise(F.current_timestamp()).alias(STAMP))
        return row.select(*[F.col(f"row.{c}").alias(c) for c in columns], STAMP)

    def _write(self, table: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        newest = self._versions(table)[:1]
        number = int(newest[0].removeprefix(VERSION)) + 1 if newest else 1
        folder = f"{self.path(table)}/{VERSION}{number:08d}"
        df.write.partitionBy(*partition_by).parquet(folder)
        self._forget(table, folder)

    def _forget(self, table: str, folder: str) -> None:
        """Remove versions that this store object wrote itself, but for the last two: a reader may still use those."""
        written = self._written.setdefault(table, [])
        written.append(folder)
        while len(written) > 2:
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
