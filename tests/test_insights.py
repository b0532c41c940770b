"""Analyses behind the return rate, against SQL over the same tables."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from rebound.operators import insights as operators
from rebound.plans import insights
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (insights.return_hotspots, insights.RETURN_HOTSPOTS_SQL),
        (insights.markdown_limit_for_target, insights.MARKDOWN_LIMIT_FOR_TARGET_SQL),
        (insights.return_window_compliance, insights.RETURN_WINDOW_COMPLIANCE_SQL),
        (insights.net_sales_by_month, insights.NET_SALES_BY_MONTH_SQL),
    ],
)
def test_jobs_match_their_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_rate_changes_match_their_sql(spark, odd_dir):
    """Effects near zero depend on the order of additions, so they are compared rounded."""
    effects = ("rate_change", "mix_effect", "rate_effect")
    found = insights.return_rate_change(spark, odd_dir)
    rounded = found.select("month", "attribute", "value", "records", *[(F.round(c, 9) + 0.0).alias(c) for c in effects])
    sql = ", ".join(f"round({c}, 9) + 0.0 AS {c}" for c in effects)
    assert_same_rows(rounded, f"SELECT month, attribute, value, records, {sql} FROM ({insights.RETURN_RATE_CHANGE_SQL})", odd_dir)
    sums = found.groupBy("month", "attribute").agg((F.sum(F.col("mix_effect") + F.col("rate_effect")) - F.first("rate_change")).alias("gap"))
    assert sums.where("abs(gap) > 1e-9").isEmpty()


def test_hotspots_match_brute_force(spark):
    rows = [(c, b, None if i % 7 == 0 else "s", int(b == "y" and c == "k" or i % 9 == 0)) for i, (c, b) in enumerate(product("klm", "xyz")) for _ in range(3 + i)]
    table = spark.createDataFrame(rows, "category string, brand string, season string, is_returned int")
    counts = Counter()
    for *values, r in rows:
        for chosen in product([True, False], repeat=3):
            if any(chosen) and all(v is not None for v, c in zip(values, chosen) if c):
                key = tuple(v if c else None for v, c in zip(values, chosen))
                counts[key, "n"] += 1
                counts[key, "r"] += r
    rate = sum(r[-1] for r in rows) / len(rows)
    expected = {k for k, what in counts if what == "n" and counts[k, "n"] >= 5 and counts[k, "r"] / counts[k, "n"] >= 1.5 * rate}
    found = operators.return_hotspots(table, 5, attributes=("category", "brand", "season")).collect()
    assert {tuple(r)[:3] for r in found} == expected and len(found) == len(expected) > 2
    assert operators.return_hotspots(table.where("is_returned = 0"), 1, attributes=("category", "brand", "season")).count() == 0
