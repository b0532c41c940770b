"""Dashboard analytics jobs against their expected-result SQL, plus hand-checked edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rebound.operators import products, statistics
from rebound.plans import analytics as jobs
from rebound.schema import PURCHASE_SCHEMA
from tests.oracle import assert_same_rows

CASES = [
    (jobs.return_statistics, jobs.RETURN_STATISTICS_SQL),
    (jobs.return_reasons, jobs.RETURN_REASONS_SQL),
    (jobs.return_rate_by_field, jobs.RETURN_RATE_BY_FIELD_SQL),
    (jobs.trend_daily, jobs.TREND_DAILY_SQL),
    (jobs.trend_weekly, jobs.TREND_WEEKLY_SQL),
    (jobs.trend_monthly, jobs.TREND_MONTHLY_SQL),
    (jobs.days_held_by_category, jobs.DAYS_HELD_BY_CATEGORY_SQL),
    (jobs.kpi_summary, jobs.KPI_SUMMARY_SQL),
    (jobs.top_brands, jobs.TOP_BRANDS_SQL),
    (jobs.normalised_reasons, jobs.NORMALISED_REASONS_SQL),
    (jobs.dataset_status, jobs.DATASET_STATUS_SQL),
    (jobs.date_range, jobs.DATE_RANGE_SQL),
    (jobs.distinct_values, jobs.DISTINCT_VALUES_SQL),
    (jobs.product_profile, jobs.PRODUCT_PROFILE_SQL),
    (jobs.top_reason_per_product, jobs.TOP_REASON_PER_PRODUCT_SQL),
    (jobs.product_catalog, jobs.PRODUCT_CATALOG_SQL),
    (jobs.return_reason_audit, jobs.RETURN_REASON_AUDIT_SQL),
    (jobs.product_lookup, jobs.PRODUCT_LOOKUP_SQL),
    (jobs.preview_rows, jobs.PREVIEW_ROWS_SQL),
    (jobs.feature_values, jobs.FEATURE_VALUES_SQL),
    (jobs.markdown_band_return_rates, jobs.MARKDOWN_BAND_RETURN_RATES_SQL),
    (jobs.repeat_imports, jobs.REPEAT_IMPORTS_SQL),
    (jobs.reason_trend_monthly, jobs.REASON_TREND_MONTHLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_job_matches_sql_tiny(spark, tiny_dir, job, sql):
    assert_same_rows(job(spark, tiny_dir), sql, tiny_dir)


def _d(s):
    return dt.date.fromisoformat(s) if s else None


# A hand-made eight-row purchase table with NULLs in most columns.
EDGE_ROWS = [
    (1, "P1", "Dresses", "A", "Winter", "S", "Red", 100.0, 0.0, 100.0, "2024-12-29", 5, 4.0, 1, "Faulty", "2025-01-08"),
    (2, "P1", "Dresses", "A", "Winter", "M", "Red", 100.0, 30.0, 70.0, "2024-12-30", 5, 5.0, 1, "Too Small", "2025-01-04"),
    (3, "P1", "Dresses", "A", "Spring", "M", "Red", 100.0, 50.0, 50.0, "2025-01-01", 5, None, 0, None, None),
    (4, "P2", "Shoes", "B", "Winter", "L", "Blue", 80.0, 25.0, 60.0, "2025-01-05", 2, 3.0, 1, None, None),
    (5, "P2", "Shoes", "B", "Winter", None, "Blue", 80.0, None, 80.0, "2025-01-06", 2, 2.0, 1, "Faulty", "2025-01-04"),
    (6, "P3", None, "B", "Summer", "S", "Black", 40.0, 50.0, 20.0, None, 0, 4.5, 1, "Faulty", "2025-02-01"),
    (7, "P4", "Tops", "C", "Summer", "S", "Black", 20.0, 0.0, 20.0, "2025-02-01", 9, 3.5, 0, None, None),
    (8, "P4", "Tops", "C", "Summer", "XL", "Black", 20.0, 0.0, 20.0, "2025-02-28", 9, 2.5, 0, "Faulty", None),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [r[:10] + (_d(r[10]),) + r[11:15] + (_d(r[15]),) for r in EDGE_ROWS]
    return spark.createDataFrame(rows, PURCHASE_SCHEMA)


def test_statistics_edge(edge):
    r = statistics.return_statistics(edge).first()
    assert (r.total_records, r.returned_records, r.overall_return_rate) == (8, 5, 0.625)
    assert r.avg_markdown_percentage == pytest.approx(155 / 7)
    assert r.avg_customer_rating == 3.5 and r.avg_current_price == 52.5


def test_empty_statistics(edge):
    r = statistics.return_statistics(edge.where(F.lit(False))).first()
    assert (r.total_records, r.returned_records, r.overall_return_rate) == (0, 0, 0.0)
    assert r.avg_current_price is None


def test_reasons_and_order(edge):
    rows = [tuple(r) for r in statistics.return_reasons(edge).collect()]
    assert rows == [("Faulty", 3), ("Too Small", 1), ("Unknown", 1)]


def test_rate_by_category_drops_null(edge):
    rows = statistics.return_rate_by_field(edge, ("category",)).collect()
    assert [(r.value, round(r.return_rate, 4), r.records) for r in rows] == [
        ("Shoes", 1.0, 2), ("Dresses", 0.6667, 3), ("Tops", 0.0, 2)]


def test_weekly_and_monthly_buckets(edge):
    weekly = {r.bucket: r.records for r in statistics.return_trend(edge, "weekly").collect()}
    assert len(weekly) == 5 and weekly["2024-12-30/2025-01-05"] == 3
    monthly = [(r.bucket, round(r.return_rate, 4), r.records) for r in statistics.return_trend(edge).collect()]
    assert monthly == [("2024-12", 1.0, 2), ("2025-01", 0.6667, 3), ("2025-02", 0.0, 2)]


def test_days_held(edge):
    rows = [(r.category, r.avg_days_held) for r in statistics.days_held_by_category(edge).collect()]
    assert rows == [("Dresses", 7.5), ("Shoes", -2.0)]


def test_kpi_summary_edge(edge):
    r = statistics.kpi_summary(edge).first()
    assert (r.return_pct, r.kept_pct, r.ratings_4_plus, r.categories, r.top_reason) == (62.5, 37.5, 3, 3, "Faulty")
    empty = statistics.kpi_summary(edge.where(F.lit(False))).first()
    assert (empty.return_pct, empty.kept_pct, empty.top_reason) == (0.0, 0.0, "N/A")


def test_audit_and_top_reason(edge):
    assert sorted(r.id for r in products.return_reason_audit(edge).collect()) == [4, 8]
    top = {r.product_id: (r.top_reason, r["count"]) for r in products.top_reason_per_product(edge).collect()}
    assert top == {"P1": ("Faulty", 1), "P2": ("Faulty", 1), "P3": ("Faulty", 1)}


def test_lookup_rejects_blank(edge):
    with pytest.raises(ValueError):
        products.product_lookup(edge, "   ")


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from rebound.sources.tables import read_purchases

    purchases = read_purchases(spark, small_dir)
    a = sorted(statistics.return_rate_by_field(purchases).collect())
    b = sorted(statistics.return_rate_by_field(purchases.repartition(13)).collect())
    assert a == b


def test_filters_reach_the_scan(spark, small_dir):
    from rebound.operators.filters import PurchaseFilter
    from rebound.sources.tables import read_purchases

    df = statistics.return_statistics(PurchaseFilter(category="Shoes", min_price=10.0).apply(read_purchases(spark, small_dir)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "category" in plan and "PythonUDF" not in plan


def test_repeat_imports_on_built_rows(spark, edge):
    from pyspark.sql import functions as F

    copies = edge.where("id IN (3, 5)").withColumn("id", F.col("id") + 100)
    found = sorted(tuple(r) for r in products.repeat_imports(edge.unionByName(copies)).collect())
    assert found == [(103, 3), (105, 5)]


def test_breakdown_counts_plus_null_rows_equal_table(spark, odd_dir):
    from rebound.sources.tables import read_purchases

    purchases = read_purchases(spark, odd_dir)
    total = purchases.count()
    by_field = {}
    for r in statistics.return_rate_by_field(purchases).collect():
        by_field[r.field_name] = by_field.get(r.field_name, 0) + r.records
    for field, records in by_field.items():
        assert records + purchases.where(F.col(field).isNull()).count() == total


def test_repeats_are_found_without_shuffling_whole_rows(spark, edge):
    plan = products.repeat_imports(edge)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert dealt and all("digest_1" in line and "return_reason" not in line for line in dealt)
