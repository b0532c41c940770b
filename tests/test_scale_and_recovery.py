"""Behaviour at sizes and after failures that ordinary test tables don't show."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from rebound.functions import rounded_mean, rounded_quotient
from rebound.operators import policy, statistics
from rebound.operators.signatures import interval_code
from rebound.plans import models
from rebound.plans.ingest import model_registry
from rebound.schema import PURCHASE_COLUMNS
from rebound.sources.store import IncrementalLoader
from rebound.sources.tables import read_if_present, read_purchases, read_scenarios
from rebound.streaming.sources import landed_files


def test_stream_reads_files_dated_long_before_the_newest(spark, tmp_path):
    landing, seen = tmp_path / "landing", []
    landing.mkdir()

    def run():
        query = (
            landed_files(spark, str(landing)).writeStream.option("checkpointLocation", str(tmp_path / "checkpoint"))
            .foreachBatch(lambda batch, _: seen.extend(r["file_name"] for r in batch.collect()))
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()

    (landing / "new.csv").write_text("product_id")
    run()
    (landing / "old.csv").write_text("product_id")
    month_ago = time.time() - 30 * 86400
    os.utime(landing / "old.csv", (month_ago, month_ago))
    run()
    assert sorted(seen) == ["new.csv", "old.csv"]


def test_means_and_percentages_are_rounded_once(spark):
    rows = spark.range(30_001).select(F.when(F.col("id") == 0, 0.13).otherwise(0.125).alias("x"))
    assert rows.agg(rounded_mean("x", 2)).first()[0] == 0.13
    pairs = spark.createDataFrame([(2300, 80), (-2300, 80), (5, 200), (15, 200), (1, 0), (None, 3)], "t long, n long")
    assert [r[0] for r in pairs.select(rounded_quotient("t", "n", 1)).collect()] == [28.8, -28.8, 0.0, 0.1, None, None]
    sales = spark.range(80).select(F.lit("B").alias("brand"), (F.col("id") < 23).cast("int").alias("is_returned"))
    assert statistics.top_brands(sales).first()["return_pct"] == 28.8


def test_policies_scan_the_history_once(spark, tiny_dir):
    purchases, scenarios = read_purchases(spark, tiny_dir), policy.valid_scenarios(read_scenarios(spark, tiny_dir))
    for frame in (policy.policy_impact(purchases, scenarios), policy.policy_impact_by_category(purchases), policy.scenario_category_grid(purchases, scenarios)):
        assert frame._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_date_bounds_far_apart(spark):
    began = time.time()
    bounds = [dt.date(1900, 1, 1), dt.date(9999, 12, 31)]
    days = spark.createDataFrame([(dt.date(1899, 1, 1),), (bounds[0],), (dt.date(2024, 1, 1),), (bounds[1],), (None,)], "d date")
    assert [r[0] for r in days.select(interval_code(F.col("d"), bounds)).collect()] == [0, 1, 2, 3, -1]
    assert time.time() - began < 20


def _feed(spark, names):
    header, line = ",".join(PURCHASE_COLUMNS), "AP1" + "," * (len(PURCHASE_COLUMNS) - 1)
    rows = [(n, dt.datetime(2025, 1, 1), i + 1, text) for n in names for i, text in enumerate((header, line))]
    return spark.createDataFrame(rows, "file_name string, file_modified timestamp, line_number int, line string")


def test_a_file_missing_from_the_ledger_is_loaded_again_once(spark, tmp_path):
    loader = IncrementalLoader(spark, str(tmp_path))
    assert loader.run(_feed(spark, ["a", "b"]))
    # As if the ledger had been written for one of the two files only.
    run_id = spark.read.parquet(loader.ledger_path).first()["run_id"]
    loader.ledger_path = str(tmp_path / "partial")
    spark.createDataFrame([("a", run_id)], "file_name string, run_id string").write.parquet(loader.ledger_path)
    assert [r["file_name"] for r in loader.loaded().collect()] == ["a"]
    assert loader.run(_feed(spark, ["a", "b"]))
    assert sorted(r["file_name"] for r in loader.loaded().collect()) == ["a", "b"]


def test_only_a_missing_folder_counts_as_empty(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "nothing")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_present(spark, str(tmp_path / "broken")).collect()


def test_scoring_fails_without_a_saved_model(spark, tiny_dir):
    model_registry(spark, tiny_dir).retire_all()
    with pytest.raises(FileNotFoundError):
        models.score_risk(spark, tiny_dir)
