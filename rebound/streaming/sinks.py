"""Exactly-once output of micro-batches.

Every micro-batch is written under its batch id with dynamic partition overwrite, so a
batch replayed after a failure or restart replaces its own earlier attempt instead of
adding to it.  Complete-mode results are snapshots: readers take the newest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.sources.tables import read_if_present
from pyspark.sql.streaming import StreamingQuery


def write_batch(batch: DataFrame, batch_id: int, output: str) -> None:
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(output)
    )


def start(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    output_mode: str,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Run the stream over everything available now, writing each batch idempotently."""

    def each(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch, batch_id) if transform else batch
        write_batch(result, batch_id, output)

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(each)
        .trigger(availableNow=True)
        .start()
    )


def read_all_batches(spark: SparkSession, output: str) -> DataFrame | None:
    return read_if_present(spark, output)


def read_latest_snapshot(spark: SparkSession, output: str) -> DataFrame | None:
    """The newest complete-mode snapshot, or None before the first batch."""
    batches = read_all_batches(spark, output)
    if batches is None:
        return None
    latest = batches.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == latest).drop("batch_id")
