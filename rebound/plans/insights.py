"""Jobs that look behind the return rate, with their expected results as SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebound.operators import insights
from rebound.schema import CATEGORICAL_FEATURES
from rebound.sources.tables import read_kpi_targets, read_purchases


def return_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.return_hotspots(read_purchases(spark, tables_dir))


def return_rate_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.return_rate_change(read_purchases(spark, tables_dir))


def markdown_limit_for_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.markdown_limits(read_purchases(spark, tables_dir), read_kpi_targets(spark, tables_dir))


def return_window_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.return_window_compliance(read_purchases(spark, tables_dir))


def net_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.net_sales_by_month(read_purchases(spark, tables_dir))


_ATTRIBUTES = ", ".join(CATEGORICAL_FEATURES)

RETURN_HOTSPOTS_SQL = f"""
WITH total AS (SELECT count(*) AS n, sum(is_returned) AS r FROM purchase_history),
combinations AS (
    SELECT {_ATTRIBUTES}, count(*) AS n, sum(is_returned) AS r
    FROM purchase_history GROUP BY CUBE ({_ATTRIBUTES})
    HAVING count(*) >= 100 AND GROUPING({_ATTRIBUTES}) < 31
    AND {" AND ".join(f"(GROUPING({a}) = 1 OR {a} IS NOT NULL)" for a in CATEGORICAL_FEATURES)}
)
SELECT {_ATTRIBUTES}, c.n AS records, c.r / c.n AS return_rate, (c.r / c.n) / (t.r / t.n) AS lift
FROM combinations c, total t WHERE t.r > 0 AND 2 * c.r * t.n >= 3 * t.r * c.n
"""

RETURN_RATE_CHANGE_SQL = f"""
WITH counts AS (
    {" UNION ALL ".join(
        f"SELECT date_trunc('month', purchase_date) AS m, '{a}' AS attribute, {a} AS value, count(*) AS n, sum(is_returned) AS r "
        f"FROM purchase_history WHERE purchase_date IS NOT NULL GROUP BY ALL" for a in CATEGORICAL_FEATURES
    )}
),
months AS (SELECT m, sum(n) AS n, sum(r) / sum(n) AS rate FROM counts WHERE attribute = 'category' GROUP BY m),
pairs AS (SELECT a.m, a.n AS n1, a.rate AS rate1, b.n AS n0, b.rate AS rate0 FROM months a JOIN months b ON b.m = a.m - INTERVAL 1 MONTH),
keys AS (SELECT m, attribute, value FROM counts UNION SELECT m + INTERVAL 1 MONTH, attribute, value FROM counts),
sides AS (
    SELECT p.*, k.attribute, k.value, coalesce(c1.n, 0) AS c1, coalesce(c0.n, 0) AS c0,
        coalesce(c1.r / c1.n, c0.r / c0.n) AS r1, coalesce(c0.r / c0.n, c1.r / c1.n) AS r0
    FROM keys k JOIN pairs p ON p.m = k.m
    LEFT JOIN counts c1 ON c1.m = k.m AND c1.attribute = k.attribute AND c1.value IS NOT DISTINCT FROM k.value
    LEFT JOIN counts c0 ON c0.m = k.m - INTERVAL 1 MONTH AND c0.attribute = k.attribute AND c0.value IS NOT DISTINCT FROM k.value
)
SELECT strftime(m, '%Y-%m') AS month, attribute, value, c1 AS records, rate1 - rate0 AS rate_change,
    (c1 / n1 - c0 / n0) * ((r0 + r1) / 2 - (rate0 + rate1) / 2) AS mix_effect, (r1 - r0) * (c0 / n0 + c1 / n1) / 2 AS rate_effect
FROM sides
"""

MARKDOWN_LIMIT_FOR_TARGET_SQL = """
WITH targets AS (
    SELECT target_set_id, coalesce(max(CASE WHEN kpi = 'return_rate' AND regexp_full_match(trim(target_text), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND trim(target_text)::DOUBLE >= 0 THEN trim(target_text)::DOUBLE END), 25.0) AS target
    FROM kpi_targets GROUP BY target_set_id
),
total AS (SELECT count(*) AS n, sum(is_returned) AS r, 100.0 * sum(is_returned) / count(*) AS baseline FROM purchase_history),
refused AS (SELECT markdown_percentage AS l, sum(sum(is_returned)) OVER (ORDER BY markdown_percentage DESC) AS r
    FROM purchase_history WHERE markdown_percentage IS NOT NULL GROUP BY markdown_percentage),
rates AS (SELECT l, 100.0 * (total.r - refused.r) / n AS rate FROM refused, total WHERE l BETWEEN 0 AND 100),
found AS (SELECT target_set_id, max(l) AS l, arg_max(rate, l) AS rate FROM targets JOIN rates ON rate <= target GROUP BY target_set_id)
SELECT t.target_set_id, target, baseline AS baseline_pct,
    CASE WHEN baseline <= target THEN 'already met' WHEN l IS NOT NULL THEN 'limit' ELSE 'out of reach' END AS outcome,
    CASE WHEN baseline > target THEN l END AS markdown_limit,
    CASE WHEN baseline > target AND l IS NOT NULL THEN rate ELSE baseline END AS result_pct
FROM targets t CROSS JOIN total LEFT JOIN found USING (target_set_id)
"""

RETURN_WINDOW_COMPLIANCE_SQL = """
SELECT category, w AS window_days, count(*) AS returns, count(*) FILTER (return_date - purchase_date > w) AS late_returns,
    count(*) FILTER (return_date - purchase_date > w) / count(*) AS late_share
FROM purchase_history, (VALUES (14), (30), (60)) v(w)
WHERE is_returned = 1 AND category IS NOT NULL AND purchase_date IS NOT NULL AND return_date IS NOT NULL GROUP BY category, w
"""

NET_SALES_BY_MONTH_SQL = """
WITH booked AS (
    SELECT coalesce(strftime(purchase_date, '%Y-%m'), 'unknown') AS month, coalesce(current_price::DECIMAL(20,6)::DECIMAL(20,2), 0) AS sales, 0::DECIMAL(20,2) AS refunds FROM purchase_history
    UNION ALL
    SELECT coalesce(strftime(return_date, '%Y-%m'), 'unknown'), 0, coalesce(current_price::DECIMAL(20,6)::DECIMAL(20,2), 0) FROM purchase_history WHERE is_returned = 1
)
SELECT month, sum(sales)::DOUBLE AS sales, sum(refunds)::DOUBLE AS refunds, (sum(sales) - sum(refunds))::DOUBLE AS net_sales FROM booked GROUP BY month
"""
