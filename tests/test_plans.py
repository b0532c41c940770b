"""Physical plans: no nested-loop or cartesian joins, no row-at-a-time Python, and filters
and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from rebound.operators import statistics
from rebound.operators.filters import PurchaseFilter
from rebound.plans import analytics, dashboard, policy
from rebound.sources.tables import read_purchases

JOBS = [
    analytics.return_rate_by_field,
    analytics.product_profile,
    analytics.top_reason_per_product,
    dashboard.scan_purchases,
    dashboard.filter_set_statistics,
    dashboard.filter_set_trends,
    dashboard.dashboard_bundle,
    dashboard.kpi_status,
    policy.policy_impact,
    policy.scenario_category_grid,
    policy.policy_filter_grid,
]


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_nested_loops_or_python_rows(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_filter_and_pruning_reach_scan(spark, tiny_dir):
    purchases = read_purchases(spark, tiny_dir)
    df = statistics.return_trend(PurchaseFilter(brand="Dune & Co", is_returned=1).apply(purchases), "monthly")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(brand), IsNotNull(is_returned), EqualTo(brand,Dune & Co), EqualTo(is_returned,1)" in plan or (
        "EqualTo(brand,Dune & Co)" in plan and "EqualTo(is_returned,1)" in plan
    )
    scan_schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert set(f.split(":")[0] for f in scan_schema.split(",")) == {"brand", "purchase_date", "is_returned"}


def test_breakdowns_share_one_scan(spark, tiny_dir):
    plan = _plan(analytics.return_rate_by_field(spark, tiny_dir))
    assert plan.count("FileScan parquet") == 1


def test_product_profile_scans_once(spark, tiny_dir):
    plan = _plan(analytics.product_profile(spark, tiny_dir))
    assert plan.count("FileScan parquet") == 1
