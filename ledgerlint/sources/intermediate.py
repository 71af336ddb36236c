"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.session import run_dir

_FOLDER = "_stored_in"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of what runs inside as soon as it ends.

    Otherwise they stay until the driver happens to collect garbage, and a job of many steps fills the disks.
    """
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage like a checkpoint, in compressed columns: a lost executor
    costs no recomputation, later steps read only the columns they use, and the
    planner knows the table's size. The folder is new for every call; it belongs to
    the cluster's checkpoint folder and is cleaned up with it, or earlier by
    :func:`discard`.
    """
    path = run_dir(df.sparkSession, name)
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    setattr(table, _FOLDER, path)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned, once everything read from them is written."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(getattr(table, _FOLDER))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
