"""Continuous jobs.  Each ``run_*`` processes everything that has arrived, then stops;
calling it again with the same checkpoint continues exactly where it left off."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.functions import predicted_flag
from rebound.ml.features import fill_inputs
from rebound.ml.risk_model import return_probability
from rebound.operators.statistics import finish_statistics, period_label, returned, statistics_aggregates
from rebound.sources.csv_rows import csv_rows
from rebound.sources.feed import parse_feed
from rebound.streaming import sinks, sources

# Ids of streamed rows: the micro-batch id in the high bits, the row's position within
# its batch (by file arrival time, name and line) in the low 40 bits.
BATCH_ID_SHIFT = 40


def run_feed_ingest(
    spark: SparkSession, landing: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None
) -> None:
    """Import delivered files as they land: one typed row per data line, each file once."""

    def parse(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = parse_feed(csv_rows(batch))
        return rows.withColumn("id", F.col("id") + F.lit(batch_id << BATCH_ID_SHIFT))

    stream = sources.landed_files(spark, landing, max_files_per_trigger)
    sinks.start(stream, output, checkpoint, "append", parse).awaitTermination()


def run_delivery_scoring(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    output: str,
    model: PipelineModel,
    medians: dict[str, float],
    max_files_per_trigger: int | None = None,
) -> None:
    """Score delivered purchases as their files land, each line once.

    ``medians`` fill missing numbers.  They come from the rows that the model was trained on, so a
    score never depends on what else arrives.
    """

    def score(batch: DataFrame, batch_id: int) -> DataFrame:
        filled = fill_inputs(parse_feed(csv_rows(batch)), medians, "file_name", "line_number", "product_id")
        scored = return_probability(model.transform(filled))
        return scored.select("file_name", "line_number", "product_id", "risk_score", predicted_flag(F.col("risk_score"), 0.5).alias("predicted_return"))

    stream = sources.landed_files(spark, landing, max_files_per_trigger)
    sinks.start(stream, output, checkpoint, "append", score).awaitTermination()


def ingested_rows(spark: SparkSession, output: str) -> DataFrame:
    rows = sinks.read_all_batches(spark, output)
    if rows is None:
        raise FileNotFoundError(f"nothing has been ingested into {output}")
    return rows.drop("batch_id")


def running_return_statistics(purchases: DataFrame) -> DataFrame:
    """Headline statistics over a stream of purchase rows (complete-mode state: one row)."""
    return finish_statistics(purchases.agg(*statistics_aggregates()))


def running_daily_trend(purchases: DataFrame) -> DataFrame:
    """Daily return rate by purchase date over a stream.  There is no watermark: rows that
    arrive late for an old day still update it; the state holds one row per calendar day."""
    return (
        purchases.where(F.col("purchase_date").isNotNull())
        .groupBy(period_label(F.col("purchase_date"), "daily").alias("bucket"))
        .agg(F.avg("is_returned").alias("return_rate"), F.count(F.lit(1)).alias("records"))
    )


def run_feed_reasons(
    spark: SparkSession, landing: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None
) -> None:
    """Count return reasons of returned imported rows as files land.

    A file arrives whole in one micro-batch, so each batch is parsed with the batch feed
    parser and its reason counts are stored under the batch id; the running totals are the
    sum over stored batches.  A replayed batch overwrites its own counts.
    """

    def counts(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = parse_feed(csv_rows(batch))
        # Filtering the rows before they are grouped would parse each line again for the filter.
        reasons = rows.groupBy(F.coalesce("return_reason", F.lit("Unknown")).alias("return_reason"))
        return reasons.agg(F.count_if(returned()).alias("count")).where("count > 0")

    stream = sources.landed_files(spark, landing, max_files_per_trigger)
    sinks.start(stream, output, checkpoint, "append", counts).awaitTermination()


def feed_reason_totals(spark: SparkSession, output: str) -> DataFrame:
    partials = sinks.read_all_batches(spark, output)
    if partials is None:
        return spark.createDataFrame([], "return_reason string, count bigint")
    return partials.groupBy("return_reason").agg(F.sum("count").cast("bigint").alias("count"))


def run_snapshot(aggregate: DataFrame, output: str, checkpoint: str) -> None:
    sinks.start(aggregate, output, checkpoint, "complete").awaitTermination()


def latest(spark: SparkSession, output: str) -> DataFrame | None:
    return sinks.read_latest_snapshot(spark, output)
