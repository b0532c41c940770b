"""Streaming sources: delivered CSV files as they land, and purchase rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rebound.schema import PURCHASE_SCHEMA
from rebound.sources.csv_rows import text_lines

# A file source otherwise ignores files dated over a week before the newest one it has seen.  The
# price is that the query's checkpoint remembers the name of every file.
ANY_AGE = "36500d"
# Files are taken together up to this size, since each micro-batch costs seconds however little it holds.
BATCH_BYTES = 1 << 30


def _limited(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    """At most ``max_files`` files in a micro-batch if given, otherwise about BATCH_BYTES."""
    reader = reader.option("maxFileAge", ANY_AGE)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", BATCH_BYTES)


def landed_files(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered files under ``landing`` as a stream of text lines.

    A file arrives whole in one micro-batch, where :func:`rebound.sources.csv_rows.csv_rows` finds its
    rows, in the layout that the batch feed parser reads.
    """
    return text_lines(_limited(spark.readStream, max_files_per_trigger), landing)


def arriving_purchases(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase rows as Parquet files land under ``landing``, with the declared schema."""
    return _limited(spark.readStream.schema(PURCHASE_SCHEMA), max_files_per_trigger).parquet(landing)
