"""A keyed table maintained from a stream's micro-batches.

Each micro-batch writes the rows whose state changed into its own folder,
``batch_id=<n>``, replacing that folder if the batch is retried after a
failure, so a replayed batch never duplicates rows. The current table is, per
key, the row of the highest batch. Together with the query's checkpoint this
survives lost executors and restarts without losing or double counting rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch_id"


def batch_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changed rows idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COLUMN}={batch_id}")

    return write


def all_rows(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The rows of all batches with their batch number; empty before the first batch."""
    with_batch = StructType(schema.fields + [StructField(BATCH_COLUMN, LongType())])
    try:
        return spark.read.schema(with_batch).parquet(table_dir)
    except AnalysisException:
        return spark.createDataFrame([], with_batch)


def current_rows(
    spark: SparkSession, table_dir: str, keys: Sequence[str], schema: StructType
) -> DataFrame:
    """Per key, the row written by the latest batch; empty before the first batch.

    Each batch writes at most one row per key (an aggregate's updated rows),
    so the current row is one ``max_by`` per key. Partial aggregation keeps a
    key rewritten by many batches to one row per map task at the exchange.
    """
    log = all_rows(spark, table_dir, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__row")
    )
    return latest.select(*keys, "__row.*").select(*schema.fieldNames())


def run_until_caught_up(query_builder, checkpoint_dir: str) -> None:
    """Start a stream that processes everything available, then stops; wait for it."""
    query = (
        query_builder.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
