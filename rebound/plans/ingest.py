"""Jobs that import delivered export files into the purchase table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebound.context import owned_dir, run_dir
from rebound.ml.registry import ModelRegistry
from rebound.sources import feed, store
from rebound.sources.tables import read_feed_lines


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every delivered file, append the rows to a purchase table, return them."""
    out = run_dir(spark, "feed_ingest")
    parsed = feed.parse_feed(read_feed_lines(spark, tables_dir))
    parsed.write.parquet(f"{out}/imported")
    imported = spark.read.parquet(f"{out}/imported")
    imported.select(*store.PURCHASE_FIELDS).write.mode("append").parquet(f"{out}/purchases")
    return imported


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.conform_schema(read_feed_lines(spark, tables_dir))


def parse_return_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.return_flag_values(read_feed_lines(spark, tables_dir))


def coerce_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.purchase_date_values(read_feed_lines(spark, tables_dir))


def _table_name(prefix: str, location: str) -> str:
    return f"{prefix}_{location.rsplit('/', 1)[-1]}"


def load_if_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-up load into the purchase table kept for this set of tables."""
    location = owned_dir(spark, "startup_purchases", tables_dir)
    return store.load_if_empty(spark, read_feed_lines(spark, tables_dir), _table_name("purchases", location), location)


def model_registry(spark: SparkSession, tables_dir: str) -> ModelRegistry:
    return ModelRegistry(spark, owned_dir(spark, "risk_models", tables_dir))


def reload_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the kept purchase table with a fresh import and retire saved risk models."""
    location = owned_dir(spark, "reloaded_purchases", tables_dir)
    result = store.reload_table(spark, read_feed_lines(spark, tables_dir), _table_name("purchases", location), location)
    model_registry(spark, tables_dir).retire_all()
    return result


def incremental_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two scheduled runs over the delivered files; the second finds nothing new."""
    loader = store.IncrementalLoader(spark, run_dir(spark, "incremental_feed_load"))
    lines = read_feed_lines(spark, tables_dir)
    loader.run(lines)
    loader.run(lines)
    return loader.loaded()
