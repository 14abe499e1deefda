"""Session helpers: building a session and locating the shared folders a job writes to.

A job writes two kinds of files besides its outputs:

* lineage cuts (``DataFrame.checkpoint``) go to the folder the cluster names in
  ``spark.checkpoint.dir``;
* the results store (keyed Parquet tables) goes to ``phenoscope.store.root`` when set,
  else to a ``phenoscope_store`` folder under ``spark.sql.warehouse.dir``.

Both settings are read from the session, so on a cluster they point at shared storage.
A checkpoint folder is only set by us when the session has none (local runs and tests).
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

STORE_ROOT_CONF = "phenoscope.store.root"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "phenoscope") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, UI off."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or the context's folder) when the cluster names one; when
    none is set, a ``_checkpoints`` folder under the warehouse is registered, which is shared
    storage wherever the warehouse is.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    target = named or f"{_warehouse(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def store_root(spark: SparkSession) -> str:
    """Root folder of the results store."""
    root = spark.conf.get(STORE_ROOT_CONF, None)
    return (root or f"{_warehouse(spark)}/phenoscope_store").rstrip("/")


def fresh_store_path(spark: SparkSession, name: str) -> str:
    """A new, empty store folder for one run of a job (never reused, never removed)."""
    return f"{store_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# DataFrames kept (persisted) by the job running in this context, released when it is done.
_KEPT: ContextVar[list[DataFrame] | None] = ContextVar("phenoscope_kept", default=None)


def keep(df: DataFrame) -> DataFrame:
    """Persist ``df`` (memory, spilling to disk) for reuse within the running job.

    Inside :func:`job_scope` the frame is released when the job's result is written; outside,
    the caller owns it.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept = _KEPT.get()
    if kept is not None:
        kept.append(df)
    return df


@contextmanager
def job_scope():
    """Scope of one job: frames kept inside it are released at its end."""
    token = _KEPT.set([])
    try:
        yield
    finally:
        for df in _KEPT.get() or []:
            df.unpersist()
        _KEPT.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return the written copy.

    Used for job results, which are small next to the frames they are computed from, so those
    frames can be released and a lost executor does not force recomputing the job.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a compressed table in the reliable checkpoint folder, and read back.

    Like :func:`materialize` for frames that are large or read several times with few columns.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
