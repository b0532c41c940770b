"""Return-policy what-if jobs: expected-result SQL, laws and hand-checked cases."""

from __future__ import annotations

import pytest

from rebound.operators import policy
from rebound.plans import policy as jobs
from tests.oracle import assert_same_rows
from tests.test_analytics import edge

CASES = [
    (jobs.policy_flag, jobs.POLICY_FLAG_SQL),
    (jobs.policy_impact, jobs.POLICY_IMPACT_SQL),
    (jobs.policy_impact_by_category, jobs.POLICY_IMPACT_BY_CATEGORY_SQL),
    (jobs.scenario_category_grid, jobs.SCENARIO_CATEGORY_GRID_SQL),
    (jobs.policy_filter_grid, jobs.POLICY_FILTER_GRID_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_threshold_30(edge):
    r = policy.policy_impact(edge, [policy.PolicyScenario("S", "t30", 30.0)]).first()
    assert r.affected_return_count == 2
    assert r.simulated_return_rate == pytest.approx(0.375) and r.delta_return_rate == pytest.approx(-0.25)
    assert r.summary == "Scenario S: baseline=0.625, simulated=0.375, delta=-0.250, affected_returns=2"


def test_threshold_30_plus_shoes(edge):
    r = policy.policy_impact(edge, [policy.PolicyScenario("S", "t30", 30.0, ("Shoes",))]).first()
    assert r.affected_return_count == 4 and r.simulated_return_rate == pytest.approx(0.125)


def test_invalid_scenarios_are_dropped(edge):
    bad = [policy.PolicyScenario("A", "", 30.0), policy.PolicyScenario("B", "x", None), policy.PolicyScenario("C", "x", 101.0)]
    assert policy.policy_impact(edge, bad).count() == 0


def test_laws_on_saved_scenarios(spark, small_dir):
    rows = jobs.policy_impact(spark, small_dir).collect()
    assert rows and all(r.delta_return_rate <= 0 for r in rows)


def test_stricter_policy_never_affects_fewer(edge):
    loose = policy.PolicyScenario("L", "loose", 60.0)
    strict = policy.PolicyScenario("S", "strict", 20.0, ("Tops",))
    out = {r.scenario_id: r.affected_return_count for r in policy.policy_impact(edge, [loose, strict]).collect()}
    assert out["S"] >= out["L"]
