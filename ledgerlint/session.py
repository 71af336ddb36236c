"""Session settings and shared folders the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Render instants in UTC so wall-clock conversions do not depend on the session.

    ``to_wall_clock`` renders the instant in the session zone before shifting it;
    pinning UTC makes every job give the same answer in any session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers a few megabytes at a time.

    By default a batch holds ten thousand rows, however long their texts are, and the executor and the
    worker each hold it whole, beside copies of it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, stream state and intermediate tables under it, so it
    must be visible to every executor (HDFS, S3 and the like). When the setting
    is unset on a local session, a fresh folder is created and recorded; a
    cluster session without it is an error, since a machine-local folder would
    lose data when an executor is lost.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="ledgerlint-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
