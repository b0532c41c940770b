"""Cleaning the purchase table and checking deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rebound.context import run_dir
from rebound.operators import cleaning
from rebound.plans import deliveries
from rebound.schema import PURCHASE_SCHEMA
from rebound.sources.tables import read_purchases
from tests.oracle import assert_same_rows


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_clean_purchases(spark, odd_dir):
    clean = deliveries.clean_purchases(spark, odd_dir)
    assert_same_rows(clean, deliveries.CLEAN_PURCHASES_SQL, odd_dir)
    assert rows_of(cleaning.clean_purchases(clean, run_dir(spark, "clean-twice"))) == rows_of(clean)


def test_preferred_spelling_counts_repeated_rows_once(spark):
    def row(i, brand, rating=4.0):
        return {"id": i, "brand": brand, "customer_rating": rating, "is_returned": 0}

    rows = [row(1, " acme"), row(2, " acme"), row(3, " acme"), row(4, "ACME", 1.0), row(5, "ACME", 2.0), row(6, " "), row(7, "Acme", 9.0)]
    table = spark.createDataFrame([tuple(r.get(f.name) for f in PURCHASE_SCHEMA) for r in rows], PURCHASE_SCHEMA)
    target = run_dir(spark, "spellings")
    found = {r["id"]: r["brand"] for r in cleaning.clean_purchases(table, target).collect()}
    assert found == {1: "ACME", 4: "ACME", 5: "ACME", 6: None}
    aside = spark.read.parquet(f"{target}/quarantined_purchases").select("id", "broken_rules").collect()
    assert [tuple(r) for r in aside] == [(7, ["rating_range"])]


def test_only_rows_that_may_repeat_are_grouped(spark, small_dir, monkeypatch):
    grouped, group = [], cleaning.without_repeats
    monkeypatch.setattr(cleaning, "without_repeats", lambda rows: grouped.append(rows.count()) or group(rows))
    purchases = read_purchases(spark, small_dir)
    clean = cleaning.clean_purchases(purchases, run_dir(spark, "grouped"))
    assert 0 < purchases.count() - clean.count() < grouped[0] < purchases.count() / 10


def test_odd_rows_are_cleaned(spark):
    def row(i, **values):
        return tuple(({"id": i, "is_returned": 0} | values).get(f.name) for f in PURCHASE_SCHEMA)

    rows = [row(1), row(2, season=" ", size="")]  # NULL and empty text are one value
    rows += [row(3, brand="\tΟΔΟΣ"), row(4, brand="οδος\u3000"), row(5, brand="ΟΔΟΣ", stock_quantity=1)]
    rows += [row(6, current_price=-0.0), row(7, current_price=0.0), row(8, current_price=-0.0, stock_quantity=1)]
    rows += [row(9, current_price=float("nan")), row(10, current_price=float("nan"))]
    rows += [row(11, color="Red"), row(11, color="Red"), row(12, size="Red")]
    clean = cleaning.clean_purchases(spark.createDataFrame(rows, PURCHASE_SCHEMA), run_dir(spark, "odd-rows"))
    kept = {r["id"]: r for r in clean.collect()}
    assert sorted(r["id"] for r in clean.collect()) == [1, 3, 5, 6, 8, 9, 11, 12]
    assert str(kept[6]["current_price"]) == str(kept[8]["current_price"]) == "0.0"


@pytest.fixture(scope="module")
def feed(spark):
    lines = [
        "Product ID,current price,is_returned,purchase_date,Extra",
        "P1,12.5,YES,2025-01-02,x",
        "P2,abc,maybe,2025-02-30,x",
        'P3,"N/A", no ,,x',
        "P4,1.0",
        "P5,1.0,1.0,2025-01-02,x,\"12,5\"\r",
        "",
        "P1,12.5,YES,2025-01-02,x",
    ]
    rows = [("a.csv", i, line) for i, line in enumerate(lines, 1)]
    table = spark.createDataFrame(rows, "file_name string, line_number int, line string")
    return table.withColumn("file_modified", F.lit("2025-03-01 00:00:00").cast("timestamp"))


def test_faults_of_lines(spark, feed):
    found = deliveries.import_checked(feed, run_dir(spark, "faults"))
    assert {tuple(r)[1:] for r in found.collect()} == {
        (3, "current_price", "unreadable", "abc"),
        (3, "is_returned", "unknown_flag", "maybe"),
        (3, "purchase_date", "unreadable", "2025-02-30"),
        (5, None, "field_count", None),
        (6, None, "field_count", None),
        (6, "is_returned", "unknown_flag", "1.0"),
    }


def test_a_delivery_can_come_twice(spark, tiny_dir, feed):
    purchases = read_purchases(spark, tiny_dir)
    once = deliveries.refresh_profiles(purchases, feed, run_dir(spark, "once"))
    again = feed.unionByName(feed.withColumn("file_name", F.lit("b_resend.csv")))
    assert rows_of(deliveries.refresh_profiles(purchases, again, run_dir(spark, "twice"))) == rows_of(once)
    assert once.where("product_id = 'P1'").select("records", "returns").first() == (1, 1)
    assert once.where("product_id in ('P2', 'P4', 'P5')").isEmpty()


def test_spellings_are_counted_without_shuffling_whole_rows(spark, tiny_dir):
    from rebound.operators.cleaning import respellings
    from rebound.sources.tables import read_purchases

    plan = respellings(read_purchases(spark, tiny_dir))._jdf.queryExecution().executedPlan().toString()
    assert not any("return_reason" in line for line in plan.splitlines() if "hashpartitioning" in line)
