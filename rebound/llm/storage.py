"""Intermediate tables, written once to the cluster's shared folder and read back.

A written table cuts the lineage: work after it survives the loss of executors without running
the steps before it again, and several later steps can read it without recomputing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebound.context import run_dir


def materialise(frame: DataFrame, purpose: str) -> DataFrame:
    """The same rows, stored under the shared folder in a fresh sub-folder."""
    spark = frame.sparkSession
    path = run_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
