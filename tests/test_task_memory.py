"""Views per product read the purchase table without sorting all rows of a task in memory."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.operators import products, risk
from rebound.sources.tables import read_purchases


def sorted_scans(df: DataFrame) -> int:
    """How many scans have a sort before their rows are shuffled or filtered by a join."""
    plan, found = df._jdf.queryExecution().executedPlan().toString().splitlines(), 0
    for k in (k for k, line in enumerate(plan) if "FileScan" in line):
        for line in reversed(plan[:k]):
            if "Exchange" in line or "Join" in line:
                break
            if "Sort" in line:
                found += 1
                break
    return found


def test_product_catalog_sorts_no_scanned_rows(spark, small_dir):
    assert sorted_scans(products.product_catalog(read_purchases(spark, small_dir))) == 0


def test_product_profile_sorts_no_scanned_rows(spark, small_dir):
    assert sorted_scans(products.product_profile(read_purchases(spark, small_dir))) == 0


def test_profile_of_a_product_with_several_brands(spark):
    columns = "id long, product_id string, category string, brand string, current_price double, customer_rating double, is_returned int, return_reason string"
    rows = [(3, "P", "Shoes", "b", 1.0, None, 1, "Late"), (2, "P", None, "a", 2.0, 4.0, 1, "Late"), (4, "P", "Shoes", "a", None, 5.0, 1, "Size")]
    rows += [(5, "P", "Shoes", "a", 3.0, 5.0, 1, "Size"), (6, "P", "Bags", "c", 3.0, 5.0, 1, "Late"), (7, None, "Bags", "c", 3.0, 5.0, 0, None)]
    found = products.product_profile(spark.createDataFrame(rows, columns)).collect()
    assert [tuple(r) for r in found] == [("P", 5, 5, 100.0, 2.25, 4.8, "Late", None, "a")]


@pytest.mark.parametrize("view", [risk.high_risk_details, risk.risk_with_top_reason, risk.risk_tiers])
def test_risk_details_sort_no_scanned_rows(spark, small_dir, view):
    scored = read_purchases(spark, small_dir).withColumn("risk_score", F.col("id") % 100 / 100)
    assert sorted_scans(view(scored, 20)) == 0


def test_catalog_takes_one_row_per_product_when_ids_repeat(spark):
    columns = [f"{c} {t}" for c, t in zip(["id", "product_id", *products.MODEL_INPUTS], ["long", *["string"] * 6, *["double"] * 3, "int", "double"])]
    row = lambda id, product, category: (id, product, category, "b", "s", "m", "red", 9.0, 0.0, 9.0, 1, 4.0)
    df = spark.createDataFrame([row(1, "P", None), row(1, "P", None), row(2, "P", "Shoes"), row(3, None, "Bags")], ", ".join(columns))
    assert [(r.product_id, r.category, r.brand) for r in products.product_catalog(df).collect()] == [("P", None, "b")]
