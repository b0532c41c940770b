"""Saved-filter, KPI and whole-dashboard jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from rebound.plans import dashboard as jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.scan_purchases, jobs.SCAN_PURCHASES_SQL),
    (jobs.filter_dimensions, jobs.FILTER_DIMENSIONS_SQL),
    (jobs.filter_returned, jobs.FILTER_RETURNED_SQL),
    (jobs.filter_price_range, jobs.FILTER_PRICE_RANGE_SQL),
    (jobs.filter_date_range, jobs.FILTER_DATE_RANGE_SQL),
    (jobs.filter_set_statistics, jobs.FILTER_SET_STATISTICS_SQL),
    (jobs.filter_set_trends, jobs.FILTER_SET_TRENDS_SQL),
    (jobs.kpi_status, jobs.KPI_STATUS_SQL),
    (jobs.dashboard_bundle, jobs.DASHBOARD_BUNDLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_every_filter_reported(spark, tiny_dir):
    assert jobs.filter_set_statistics(spark, tiny_dir).count() == 64


def test_refresh_has_every_section(spark, tiny_dir):
    sections = {r.section for r in jobs.dashboard_refresh(spark, tiny_dir).select("section").distinct().collect()}
    assert {"statistics", "kpi_cards", "kpi_status", "return_reasons", "trend_monthly", "rate_by_category",
            "rate_by_season", "rate_by_brand", "rate_by_size", "top_brands", "days_held"} <= sections


def _panel(refresh, section):
    return {(r.item, r.metric): r.value for r in refresh.where(f"section = '{section}'").collect()}


def test_refresh_panels_equal_standalone_operators(spark, small_dir):
    from pyspark.sql import functions as F

    from rebound.operators import statistics
    from rebound.operators.filters import PurchaseFilter
    from rebound.sources.tables import read_kpi_targets, read_purchases

    purchases = PurchaseFilter(season="Spring").apply(read_purchases(spark, small_dir))
    targets = read_kpi_targets(spark, small_dir).where(F.col("target_set_id") == "targets_02")
    refresh = jobs.dashboard_refresh_for(purchases, targets).cache()

    stats = statistics.return_statistics(purchases).first()
    panel = _panel(refresh, "statistics")
    for c in ("total_records", "returned_records", "overall_return_rate", "avg_markdown_percentage",
              "avg_customer_rating", "avg_current_price"):
        assert panel[(None, c)] == pytest.approx(stats[c], rel=1e-12)

    cards = statistics.kpi_summary(purchases).first()
    panel = _panel(refresh, "kpi_cards")
    for c in ("return_pct", "kept_pct", "avg_rating", "avg_price", "ratings_4_plus", "categories"):
        assert panel[(cards.top_reason, c)] == cards[c]

    reasons = {r.return_reason: r["count"] for r in statistics.return_reasons(purchases).collect()}
    assert {k[0]: v for k, v in _panel(refresh, "return_reasons").items()} == reasons

    for field in statistics.BREAKDOWN_FIELDS:
        expected = {(r[field], "records"): r.records for r in statistics.rate_for_field(purchases, field).collect()}
        got = {k: v for k, v in _panel(refresh, f"rate_by_{field}").items() if k[1] == "records"}
        assert got == expected

    brands = {(r.brand, "rank"): r.rank for r in statistics.top_brands(purchases).collect()}
    assert {k: v for k, v in _panel(refresh, "top_brands").items() if k[1] == "rank"} == brands

    held = {(r.category, "avg_days_held"): r.avg_days_held for r in statistics.days_held_by_category(purchases).collect()}
    assert {k: v for k, v in _panel(refresh, "days_held").items() if k[1] == "avg_days_held"} == held
    assert refresh.where("section = 'kpi_status'").count() == 4
