"""Readers for the tables a deployment keeps as one Parquet folder each.

Readers return lazy DataFrames; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rebound.schema import PURCHASE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored purchase table, with the declared column order."""
    df = read_table(spark, tables_dir, "purchase_history")
    return df.select(*[f.name for f in PURCHASE_SCHEMA.fields])


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def read_filter_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "filter_sets")


def read_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scenarios")


def read_kpi_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kpi_targets")


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A Parquet folder, or None if nothing has been written there; any other failure is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
