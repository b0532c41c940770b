"""Streaming jobs: exactly-once results across stops and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rebound.context import run_dir
from rebound.ml import features, risk_model
from rebound.operators import statistics
from rebound.sources.tables import read_purchases
from rebound.streaming import jobs, sources

# Made-up delivered export files for the test.
HEADER = "product_id,category,brand,season,size,color,original_price,markdown_percentage,current_price,purchase_date,stock_quantity,customer_rating,is_returned,return_reason,return_date"
FILES = {
    "inbound/2025-11-01/a.csv": [HEADER, "P1,Tops,B,Winter,S,Red,10,0,10,2025-10-01,3,4.0,yes,Faulty,2025-10-05", "P2,Tops,B,Winter,M,Red,12,50,6,2025-10-02,3,3.0,0,,"],
    "inbound/2025-11-02/b.csv": [" Product ID ,Is Returned,Return Reason\r", "P3,TRUE,\"Too small, said \"\"tiny\"\"\"\r", "P4,no,\r", ""],
    "inbound/2025-11-03/c.csv": [HEADER, "P5,Shoes,C,Summer,40,Black,80,10,72,2025-10-20,1,2.0,1,,"],
}


def _local(path: str) -> str:
    return path.split(":", 1)[1] if path.startswith("file:") else path


def _deliver(landing: str, names: list[str]) -> None:
    for name in names:
        path = os.path.join(_local(landing), name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(FILES[name]))


def test_file_stream_ingests_each_file_once_across_restarts(spark):
    work = run_dir(spark, "test_stream_ingest")
    names = sorted(FILES)
    _deliver(f"{work}/landing", names[:2])
    jobs.run_feed_ingest(spark, f"{work}/landing", f"{work}/checkpoint", f"{work}/out", max_files_per_trigger=1)
    jobs.run_feed_ingest(spark, f"{work}/landing", f"{work}/checkpoint", f"{work}/out", max_files_per_trigger=1)
    _deliver(f"{work}/landing", names[2:])
    jobs.run_feed_ingest(spark, f"{work}/landing", f"{work}/checkpoint", f"{work}/out", max_files_per_trigger=1)
    rows = {r.product_id: r for r in jobs.ingested_rows(spark, f"{work}/out").collect()}
    assert sorted(rows) == ["P1", "P2", "P3", "P4", "P5"]
    assert rows["P3"].return_reason == 'Too small, said "tiny"' and rows["P3"].is_returned == 1
    assert rows["P1"].file_name == "inbound/2025-11-01/a.csv" and rows["P1"].line_number == 2
    ids = [r.id for r in rows.values()]
    assert len(set(ids)) == 5 and rows["P5"].id > rows["P1"].id


def test_deliveries_are_scored_once_and_alike(spark, tiny_dir):
    rows = features.training_rows(read_purchases(spark, tiny_dir))
    model, medians = risk_model.fit(rows, risk_model.logistic_regression), features.input_medians(rows)
    names, runs = sorted(FILES), []
    for waves in ([names[:1], names[1:]], [names[::-1]]):
        work = run_dir(spark, "test_scoring")
        for wave in waves:
            _deliver(f"{work}/landing", wave)
            for _ in range(2):
                jobs.run_delivery_scoring(spark, f"{work}/landing", f"{work}/checkpoint", f"{work}/out", model, medians)
        runs.append(sorted(tuple(r) for r in jobs.ingested_rows(spark, f"{work}/out").collect()))
    assert runs[0] == runs[1] and [r[2] for r in runs[0]] == ["P1", "P2", "P3", "P4", "P5"]
    scores = {r[2]: r[3] for r in runs[0]}
    assert scores["P3"] == scores["P4"] != scores["P1"]  # both lack every model input
    assert all(r[4] == (r[3] >= 0.5) for r in runs[0])


def test_reason_counts_survive_restart(spark):
    work = run_dir(spark, "test_stream_reasons")
    names = sorted(FILES)
    for wave in (names[:1], names[1:]):
        _deliver(f"{work}/landing", wave)
        jobs.run_feed_reasons(spark, f"{work}/landing", f"{work}/checkpoint", f"{work}/out")
    counts = {r.return_reason: r["count"] for r in jobs.feed_reason_totals(spark, f"{work}/out").collect()}
    assert counts == {"Faulty": 1, 'Too small, said "tiny"': 1, "Unknown": 1}


def test_running_statistics_and_late_days_match_batch(spark, tiny_dir):
    work = run_dir(spark, "test_stream_stats")
    purchases = read_purchases(spark, tiny_dir)
    newest_first = [purchases.where(F.col("purchase_date") >= "2025-01-01"), purchases.where(~(F.col("purchase_date") >= "2025-01-01") | F.col("purchase_date").isNull())]
    for wave in newest_first:
        wave.write.mode("append").parquet(f"{work}/landing")
        stream = sources.arriving_purchases(spark, f"{work}/landing")
        jobs.run_snapshot(jobs.running_return_statistics(stream), f"{work}/stats", f"{work}/stats_checkpoint")
        jobs.run_snapshot(jobs.running_daily_trend(sources.arriving_purchases(spark, f"{work}/landing")), f"{work}/trend", f"{work}/trend_checkpoint")
    got = jobs.latest(spark, f"{work}/stats").first()
    want = statistics.return_statistics(purchases).first()
    assert (got.total_records, got.returned_records) == (want.total_records, want.returned_records)
    trend = sorted((r.bucket, r.records) for r in jobs.latest(spark, f"{work}/trend").collect())
    batch = sorted((r.bucket, r.records) for r in statistics.return_trend(purchases, "daily").collect())
    assert trend == batch
