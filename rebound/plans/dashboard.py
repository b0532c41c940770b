"""Jobs over saved dashboard filters and KPI targets, and whole-dashboard refreshes."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.operators import dashboard, filters, kpi, statistics
from rebound.operators.filters import PurchaseFilter
from rebound.plans.sql_text import rounded_mean_sql
from rebound.sources.tables import read_filter_sets, read_kpi_targets, read_purchases


def scan_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.scan_purchases(read_purchases(spark, tables_dir), read_filter_sets(spark, tables_dir))


def _counts(spark: SparkSession, tables_dir: str, groups: tuple[str, ...]) -> DataFrame:
    return filters.matched_row_counts(read_purchases(spark, tables_dir), read_filter_sets(spark, tables_dir), groups)


def filter_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir, ("dimensions",))


def filter_returned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir, ("returned",))


def filter_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir, ("price",))


def filter_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir, ("date",))


def filter_set_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_set_statistics(read_purchases(spark, tables_dir), read_filter_sets(spark, tables_dir))


def filter_set_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_set_trends(read_purchases(spark, tables_dir), read_filter_sets(spark, tables_dir))


def kpi_status_for(purchases: DataFrame, kpi_targets: DataFrame) -> DataFrame:
    summary = statistics.kpi_summary(purchases).withColumn(
        "records", purchases.agg(F.count(F.lit(1))).scalar()
    )
    return kpi.kpi_status(summary, kpi_targets)


def kpi_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_status_for(read_purchases(spark, tables_dir), read_kpi_targets(spark, tables_dir))


def dashboard_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_bundle(read_purchases(spark, tables_dir))


def dashboard_refresh_for(purchases: DataFrame, kpi_targets: DataFrame) -> DataFrame:
    """Every dashboard panel under one filter, as one long table (section, item, metric, value).

    Sections: statistics, kpi cards, kpi status (set, KPI and status as the item, target as
    the value), reasons, monthly trend, rate by category, season, brand and size, top brands
    and days held.  The purchase rows are scanned once; the small per-value aggregate is
    checkpointed and every panel is derived from it.
    """
    from rebound.context import ensure_checkpoint_dir

    ensure_checkpoint_dir(purchases.sparkSession)
    aggregates = dashboard.panel_aggregates(purchases).checkpoint(eager=True)
    return dashboard.dashboard_panels(aggregates, kpi_targets)


# The saved filter and KPI target set the example refresh runs under.
EXAMPLE_FILTER_ID = "F005"
EXAMPLE_TARGET_SET = "targets_02"


def dashboard_refresh(
    spark: SparkSession, tables_dir: str, filter_id: str = EXAMPLE_FILTER_ID, target_set: str = EXAMPLE_TARGET_SET
) -> DataFrame:
    saved = dict(filters.saved_filters(read_filter_sets(spark, tables_dir).where(F.col("filter_id") == filter_id)))
    chosen = saved.get(filter_id, PurchaseFilter())
    purchases = chosen.apply(read_purchases(spark, tables_dir))
    targets = read_kpi_targets(spark, tables_dir).where(F.col("target_set_id") == target_set)
    return dashboard_refresh_for(purchases, targets)


# Expected-result SQL (DuckDB dialect).  ``f`` is a saved filter row, ``p`` a purchase row.
FILTER_DIMENSIONS_MATCH = """
  (f.category IS NULL OR f.category IN ('', 'All') OR p.category = f.category)
  AND (f.brand IS NULL OR f.brand IN ('', 'All') OR p.brand = f.brand)
  AND (f.season IS NULL OR f.season IN ('', 'All') OR p.season = f.season)
  AND (f.size IS NULL OR f.size = '' OR p.size = f.size)
  AND (f.color IS NULL OR f.color = '' OR p.color = f.color)
  AND (f.product_id IS NULL OR f.product_id = '' OR p.product_id = f.product_id)"""
FILTER_RETURNED_MATCH = "(f.is_returned IS NULL OR p.is_returned = f.is_returned)"
FILTER_PRICE_MATCH = """(f.min_price IS NULL OR p.current_price >= f.min_price)
  AND (f.max_price IS NULL OR p.current_price <= f.max_price)"""
FILTER_DATE_MATCH = """(f.date_from IS NULL OR p.purchase_date >= f.date_from)
  AND (f.date_to IS NULL OR p.purchase_date <= f.date_to)"""
FILTER_MATCH = " AND ".join([FILTER_DIMENSIONS_MATCH, FILTER_RETURNED_MATCH, FILTER_PRICE_MATCH, FILTER_DATE_MATCH])


def matched_rows_sql(condition: str) -> str:
    return f"""
SELECT f.filter_id, count(p.id)::BIGINT AS matched_rows
FROM filter_sets f LEFT JOIN purchase_history p ON {condition}
GROUP BY f.filter_id"""


SCAN_PURCHASES_SQL = f"SELECT f.filter_id, p.id FROM filter_sets f JOIN purchase_history p ON {FILTER_MATCH}"
FILTER_DIMENSIONS_SQL = matched_rows_sql(FILTER_DIMENSIONS_MATCH)
FILTER_RETURNED_SQL = matched_rows_sql(FILTER_RETURNED_MATCH)
FILTER_PRICE_RANGE_SQL = matched_rows_sql(FILTER_PRICE_MATCH)
FILTER_DATE_RANGE_SQL = matched_rows_sql(FILTER_DATE_MATCH)

FILTER_SET_STATISTICS_SQL = f"""
SELECT f.filter_id, count(p.id)::BIGINT AS total_records,
       count(p.id) FILTER (WHERE p.is_returned = 1)::BIGINT AS returned_records,
       coalesce(count(p.id) FILTER (WHERE p.is_returned = 1) / nullif(count(p.id), 0)::DOUBLE, 0.0) AS overall_return_rate,
       avg(p.markdown_percentage) AS avg_markdown_percentage,
       avg(p.customer_rating) AS avg_customer_rating,
       avg(p.current_price) AS avg_current_price
FROM filter_sets f LEFT JOIN purchase_history p ON {FILTER_MATCH}
GROUP BY f.filter_id"""

FILTER_SET_TRENDS_SQL = f"""
SELECT f.filter_id, strftime(p.purchase_date, '%Y-%m') AS bucket, avg(p.is_returned) AS return_rate, count(*)::BIGINT AS records
FROM filter_sets f JOIN purchase_history p ON {FILTER_MATCH} AND p.purchase_date IS NOT NULL
GROUP BY 1, 2"""

KPI_STATUS_SQL = r"""
WITH cur AS (
  SELECT round_even(coalesce(100.0 * count(*) FILTER (WHERE is_returned = 1) / nullif(count(*), 0), 0.0), 1) AS return_rate,
         round_even(coalesce(100.0 * count(*) FILTER (WHERE is_returned <> 1) / nullif(count(*), 0), 0.0), 1) AS kept_rate,
         coalesce(""" + rounded_mean_sql("customer_rating", 1) + r""", 0.0) AS avg_rating,
         count(*)::DOUBLE AS records
  FROM purchase_history
), current_values AS (
  SELECT 'return_rate' AS kpi, return_rate AS current_value FROM cur
  UNION ALL SELECT 'kept_rate', kept_rate FROM cur
  UNION ALL SELECT 'avg_rating', avg_rating FROM cur
  UNION ALL SELECT 'records', records FROM cur
), specs AS (
  SELECT * FROM (VALUES ('return_rate', 25.0::DOUBLE, true), ('kept_rate', 75.0, false),
                        ('avg_rating', 4.0, false), ('records', 10000.0, false)) s(kpi, default_target, lower_is_better)
), sets AS (SELECT DISTINCT target_set_id FROM kpi_targets),
overrides AS (
  SELECT target_set_id, kpi, max(v) AS override FROM (
    SELECT target_set_id, kpi,
           CASE WHEN regexp_full_match(trim(target_text, E' \t\n\r\x0B\f'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(target_text, E' \t\n\r\x0B\f') AS DOUBLE) END AS v
    FROM kpi_targets)
  WHERE v IS NOT NULL AND isfinite(v) AND v >= 0
  GROUP BY 1, 2
), joined AS (
  SELECT s.target_set_id, sp.kpi, c.current_value, coalesce(o.override, sp.default_target) AS target, sp.lower_is_better
  FROM sets s CROSS JOIN specs sp
  JOIN current_values c ON c.kpi = sp.kpi
  LEFT JOIN overrides o ON o.target_set_id = s.target_set_id AND o.kpi = sp.kpi
)
SELECT target_set_id, kpi, current_value, target,
       CASE WHEN target = 0 THEN '—'
            WHEN lower_is_better THEN CASE WHEN current_value <= target THEN 'On Target'
                                           WHEN current_value <= target * 1.2 THEN 'At Risk' ELSE 'Off Target' END
            ELSE CASE WHEN current_value >= target THEN 'On Target'
                      WHEN current_value >= target * 0.8 THEN 'At Risk' ELSE 'Off Target' END END AS status
FROM joined"""

DASHBOARD_BUNDLE_SQL = """
SELECT 'statistics' AS section, NULL::VARCHAR AS item, metric, value FROM (
  SELECT count(*)::DOUBLE AS total_records,
         count(*) FILTER (WHERE is_returned = 1)::DOUBLE AS returned_records,
         coalesce(count(*) FILTER (WHERE is_returned = 1) / nullif(count(*), 0)::DOUBLE, 0.0) AS overall_return_rate,
         avg(markdown_percentage) AS avg_markdown_percentage,
         avg(customer_rating) AS avg_customer_rating,
         avg(current_price) AS avg_current_price
  FROM purchase_history) UNPIVOT INCLUDE NULLS (value FOR metric IN (total_records, returned_records,
       overall_return_rate, avg_markdown_percentage, avg_customer_rating, avg_current_price))
UNION ALL
SELECT 'return_reasons', coalesce(return_reason, 'Unknown'), 'count', count(*)::DOUBLE
FROM purchase_history WHERE is_returned = 1 GROUP BY 2
UNION ALL
SELECT 'trend_monthly', bucket, metric, value FROM (
  SELECT strftime(purchase_date, '%Y-%m') AS bucket, avg(is_returned)::DOUBLE AS return_rate, count(*)::DOUBLE AS records
  FROM purchase_history WHERE purchase_date IS NOT NULL GROUP BY 1) UNPIVOT (value FOR metric IN (return_rate, records))
UNION ALL
SELECT 'rate_by_category', category, metric, value FROM (
  SELECT category, avg(is_returned)::DOUBLE AS return_rate, count(*)::DOUBLE AS records
  FROM purchase_history WHERE category IS NOT NULL GROUP BY 1) UNPIVOT (value FOR metric IN (return_rate, records))
"""
