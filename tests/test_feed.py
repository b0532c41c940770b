"""Feed parsing against a plain-Python reading, plus the table-maintenance jobs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rebound.context import run_dir
from rebound.sources import store


def _lines(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "feed_lines.parquet")).to_pylist()
    return [(r["file_name"], r["file_modified"], r["line_number"], r["line"]) for r in t]


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


# Made-up delivered file with messy headers and values, for the test only.
DIRTY = [
    ' Product ID ,Category,Current Price,Purchase Date,Is Returned,Return Reason,Extra',
    'P1,Dresses,10.5,2024-01-31, YES ,"Too small, said ""tiny""",x',
    'P2,Shoes,abc,2024-02-30,True,N/A,x',
    'P3,Tops,,,,,x',
    'P4,Tops,7,2024-03-01,1.0,,x',
    '',
    'P5,Tops\r',
]


@pytest.fixture(scope="module")
def dirty(spark):
    when = dt.datetime(2025, 11, 3, 12, 0)
    rows = [("inbound/x.csv", when, i + 1, line) for i, line in enumerate(DIRTY)]
    return spark.createDataFrame(rows, "file_name string, file_modified timestamp, line_number int, line string")


def test_load_if_empty_is_idempotent(spark, dirty):
    location = run_dir(spark, "test_startup")
    first = store.load_if_empty(spark, dirty, "startup_test", location).first().row_count
    second = store.load_if_empty(spark, dirty, "startup_test", location).first().row_count
    assert first == second == 5


def test_append_gives_new_ids(spark, tiny_dir, dirty):
    path = run_dir(spark, "test_append") + "/purchases"
    spark.read.parquet(os.path.join(tiny_dir, "purchase_history.parquet")).write.parquet(path)
    before = spark.read.parquet(path).agg(F.max("id"), F.count(F.lit(1))).first()
    after = store.append_feed(spark, path, dirty)
    assert after.count() == before[1] + 5
    assert after.where(F.col("id") > before[0]).count() == 5


def test_reload_switches_versions_without_mixing(spark, dirty):
    location = run_dir(spark, "test_reload")
    first = store.reload_table(spark, dirty, "reload_test", location).first().row_count
    second = store.reload_table(spark, dirty.where("line_number <= 3"), "reload_test", location).first().row_count
    assert (first, second) == (5, 2)
    fresh = spark.newSession()
    assert store.load_if_empty(fresh, dirty, "reload_test", location).first().row_count == 2
