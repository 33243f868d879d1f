"""Parquet tables of a trend warehouse folder, and shared scratch storage.

A warehouse folder holds one Parquet dataset per table, named ``<table>.parquet``
(for example ``raw_trends.parquet``, ``trend_snapshots.parquet``,
``places.parquet``).  Folders may live on any Hadoop file system.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a warehouse folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    Checkpoints, intermediate tables and stream state go there so that every
    executor can reach them and they survive the loss of any one machine.  A
    setting made on the running session is passed on to the SparkContext, so
    ``DataFrame.checkpoint`` uses it too.  In local mode, with no setting, a
    fresh local folder is used instead (it is the only machine); on a cluster
    the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    if not configured:
        configured = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="trendscope-")
        sc.setCheckpointDir(os.path.join(local, "checkpoints"))
        return local
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new folder under :func:`shared_dir` and read it back.

    Loops should prefer this to checkpoints: a checkpoint keeps what Spark has worked out
    about the values of its columns, which grows from round to round and slows planning.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_if_possible(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared folder, or ``df`` itself when none is configured.

    For small intermediate results that are read twice: with a shared folder
    they are computed once, without one they are simply computed again.
    """
    try:
        shared_dir(df.sparkSession)
    except RuntimeError:
        return df
    return df.checkpoint()


def point_table_at(spark: SparkSession, table: str, schema: StructType, path: str) -> None:
    """Make the catalog's ``table`` read the Parquet files at ``path``, creating it if needed."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def publish_table(df: DataFrame, table: str, folder: str) -> str:
    """Write ``df`` as a new version of the catalog's ``table`` under ``folder``; return its path.

    The table is switched to the version once it is complete.  Readers see the
    old version or the new one, and a run that fails leaves the old one in
    place.  Earlier versions stay on storage.
    """
    path = f"{folder.rstrip('/')}/version-{uuid.uuid4().hex}"
    df.write.parquet(path)
    point_table_at(df.sparkSession, table, df.schema, path)
    return path
