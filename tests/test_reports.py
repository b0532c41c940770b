"""CSV export round trips, report exports and ad hoc SQL."""

from __future__ import annotations

import datetime as dt
from rebound.plans import reports
from tests.oracle import assert_same_rows


def test_csv_export_round_trip_on_odd_rows(spark, odd_dir):
    assert_same_rows(reports.csv_export(spark, odd_dir), reports.CSV_EXPORT_SQL, odd_dir)


def test_sql_query_binds_parameters(spark, odd_dir):
    assert_same_rows(reports.sql_query(spark, odd_dir), reports.SQL_QUERY_SQL, odd_dir)


def test_summary_sections(spark, tiny_dir):
    sections = {r.section for r in reports.summary_export(spark, tiny_dir).select("section").distinct().collect()}
    assert {"report", "statistics", "kpi", "rate_by_category", "return_reasons", "monthly_trend"} <= sections


def test_summary_report_orders_reasons_and_formats(spark, small_dir):
    from rebound.operators import statistics
    from rebound.sources.tables import read_kpi_targets, read_purchases

    purchases = read_purchases(spark, small_dir)
    report = reports.summary_report(purchases, read_kpi_targets(spark, small_dir).where("target_set_id = 'targets_01'"),
                                    "none", dt.datetime(2026, 1, 1))
    rows = report.where("section = 'return_reasons'").orderBy("position").collect()
    expected = statistics.return_reasons(purchases).collect()
    assert [(r.item, int(r.value)) for r in rows] == [(e.return_reason, e["count"]) for e in expected]
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    stats = {r.metric: r.value for r in report.where("section = 'statistics'").collect()}
    assert stats["total_records"] == str(purchases.count()) and len(stats["avg_price"].split(".")[1]) == 2
