"""Return-policy what-if jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebound.operators import policy
from rebound.sources.tables import read_filter_sets, read_purchases, read_scenarios

# The example policy: refuse returns marked down 30% or more, and all returns of dresses.
EXAMPLE_POLICY = policy.PolicyScenario("example", "Deep markdown and dresses", 30.0, ("Dresses",), (), ())


def policy_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.policy_flag(read_purchases(spark, tables_dir), EXAMPLE_POLICY)


def policy_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    scenarios = policy.read_scenarios(read_scenarios(spark, tables_dir))
    return policy.policy_impact(read_purchases(spark, tables_dir), scenarios)


def policy_impact_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return policy.policy_impact_by_category(read_purchases(spark, tables_dir), 50.0)


def scenario_category_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    scenarios = policy.read_scenarios(read_scenarios(spark, tables_dir))
    return policy.scenario_category_grid(read_purchases(spark, tables_dir), scenarios)


def policy_filter_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    scenarios = policy.read_scenarios(read_scenarios(spark, tables_dir))
    return policy.policy_filter_grid(read_purchases(spark, tables_dir), scenarios, read_filter_sets(spark, tables_dir))


# Expected-result SQL (DuckDB dialect).
VALID_SCENARIOS = """
valid AS (
  SELECT * FROM scenarios
  WHERE scenario_id IS NOT NULL AND scenario_id <> '' AND name IS NOT NULL AND name <> ''
    AND markdown_threshold IS NOT NULL AND markdown_threshold BETWEEN 0 AND 100
)"""
RESTRICTED = """(coalesce(p.markdown_percentage >= s.markdown_threshold, false)
   OR coalesce(list_contains(s.excluded_categories, p.category), false)
   OR coalesce(list_contains(s.excluded_brands, p.brand), false)
   OR coalesce(list_contains(s.excluded_seasons, p.season), false))"""
IMPACT = """coalesce(returns / nullif(n, 0)::DOUBLE, 0.0) AS baseline_return_rate,
       coalesce((returns - affected) / nullif(n, 0)::DOUBLE, 0.0) AS simulated_return_rate,
       coalesce((returns - affected) / nullif(n, 0)::DOUBLE, 0.0) - coalesce(returns / nullif(n, 0)::DOUBLE, 0.0) AS delta_return_rate,
       affected::BIGINT AS affected_return_count"""

POLICY_FLAG_SQL = """
SELECT id, CASE WHEN coalesce(markdown_percentage >= 30, false) OR coalesce(category = 'Dresses', false) THEN 1 ELSE 0 END AS restricted
FROM purchase_history"""

POLICY_IMPACT_SQL = f"""
WITH {VALID_SCENARIOS},
counts AS (
  SELECT s.scenario_id, count(*) AS n, count(*) FILTER (WHERE p.is_returned = 1) AS returns,
         count(*) FILTER (WHERE p.is_returned = 1 AND {RESTRICTED}) AS affected
  FROM valid s CROSS JOIN purchase_history p GROUP BY s.scenario_id
), impact AS (SELECT scenario_id, {IMPACT} FROM counts)
SELECT *, 'Scenario ' || scenario_id || ': baseline=' || printf('%.3f', round_even(baseline_return_rate, 3) + 0.0)
          || ', simulated=' || printf('%.3f', round_even(simulated_return_rate, 3) + 0.0)
          || ', delta=' || CASE WHEN delta_return_rate >= 0 THEN '+' ELSE '' END
          || printf('%.3f', round_even(delta_return_rate, 3) + 0.0)
          || ', affected_returns=' || affected_return_count AS summary
FROM impact"""

POLICY_IMPACT_BY_CATEGORY_SQL = f"""
SELECT category, n::BIGINT AS records, {IMPACT} FROM (
  SELECT category, count(*) AS n, count(*) FILTER (WHERE is_returned = 1) AS returns,
         count(*) FILTER (WHERE is_returned = 1 AND coalesce(markdown_percentage >= 50, false)) AS affected
  FROM purchase_history WHERE category IS NOT NULL GROUP BY category)"""

SCENARIO_CATEGORY_GRID_SQL = f"""
WITH {VALID_SCENARIOS}
SELECT scenario_id, category, n::BIGINT AS records, {IMPACT} FROM (
  SELECT s.scenario_id, p.category, count(*) AS n, count(*) FILTER (WHERE p.is_returned = 1) AS returns,
         count(*) FILTER (WHERE p.is_returned = 1 AND {RESTRICTED}) AS affected
  FROM valid s CROSS JOIN purchase_history p WHERE p.category IS NOT NULL GROUP BY 1, 2)"""


def _policy_filter_grid_sql() -> str:
    from rebound.plans.dashboard import FILTER_MATCH

    return f"""
WITH {VALID_SCENARIOS},
pairs AS (SELECT f.filter_id, p.* FROM filter_sets f JOIN purchase_history p ON {FILTER_MATCH}),
counts AS (
  SELECT s.scenario_id, f.filter_id, count(p.id) AS n, count(p.id) FILTER (WHERE p.is_returned = 1) AS returns,
         count(p.id) FILTER (WHERE p.is_returned = 1 AND {RESTRICTED}) AS affected
  FROM valid s CROSS JOIN filter_sets f LEFT JOIN pairs p ON p.filter_id = f.filter_id
  GROUP BY 1, 2)
SELECT scenario_id, filter_id, n::BIGINT AS records, {IMPACT} FROM counts"""


POLICY_FILTER_GRID_SQL = _policy_filter_grid_sql()
