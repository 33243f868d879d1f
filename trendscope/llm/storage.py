"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trendscope.sources.tables import fresh_dir

#: Spark setting: remove the shuffle files of a query from the executors' disks when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark setting: rows that an executor and its Python process hand each other at a time.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows hold whole texts, which both sides keep several times while they pass a batch on.
TEXTS_PER_BATCH = 1000


def materialize(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """Write `df` as Parquet to a new folder in shared storage and read it back.

    Later steps then start from files that survive lost executors, and Spark knows
    the table's true size when it chooses joins. Nothing needs the shuffle files of the
    write afterwards, so Spark removes them instead of keeping those of every step.
    Texts pass between executors and Python in small batches meanwhile.
    Rows with one value of the column `by` can be read without the others.
    """
    path = fresh_dir(df.sparkSession, label)
    conf = df.sparkSession.conf
    before = {name: conf.get(name) for name in (SHUFFLE_CLEANUP, BATCH_ROWS)}
    rows = int(before[BATCH_ROWS])
    conf.set(SHUFFLE_CLEANUP, "true")
    conf.set(BATCH_ROWS, str(min(rows, TEXTS_PER_BATCH) if rows > 0 else TEXTS_PER_BATCH))
    try:
        df.write.parquet(path, partitionBy=by)
    finally:
        for name, value in before.items():
            conf.set(name, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)
