"""Dashboard analytics jobs over the whole purchase table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebound.operators import products, statistics
from rebound.schema import FILTER_DIMENSIONS
from rebound.plans.sql_text import rounded_mean_sql
from rebound.sources.tables import read_purchases


def return_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.return_statistics(read_purchases(spark, tables_dir))


def return_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.return_reasons(read_purchases(spark, tables_dir))


def return_rate_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.return_rate_by_field(read_purchases(spark, tables_dir))


def trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.return_trend(read_purchases(spark, tables_dir), "daily")


def trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.return_trend(read_purchases(spark, tables_dir), "weekly")


def trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.return_trend(read_purchases(spark, tables_dir), "monthly")


def days_held_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.days_held_by_category(read_purchases(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.kpi_summary(read_purchases(spark, tables_dir))


def top_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.top_brands(read_purchases(spark, tables_dir))


def normalised_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.reason_key_counts(read_purchases(spark, tables_dir))


def dataset_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.dataset_status(read_purchases(spark, tables_dir))


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.date_range(read_purchases(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.distinct_values(read_purchases(spark, tables_dir), FILTER_DIMENSIONS)


def product_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_profile(read_purchases(spark, tables_dir))


def top_reason_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.top_reason_per_product(read_purchases(spark, tables_dir))


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_catalog(read_purchases(spark, tables_dir))


def return_reason_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.return_reason_audit(read_purchases(spark, tables_dir))


# The product code a user typed into the explorer's search box in the example job.
EXAMPLE_PRODUCT_CODE = " AP900000000 "


def product_lookup(spark: SparkSession, tables_dir: str, product_code: str = EXAMPLE_PRODUCT_CODE) -> DataFrame:
    return products.product_lookup(read_purchases(spark, tables_dir), product_code)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return products.preview_rows(read_purchases(spark, tables_dir), n)


def feature_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.feature_values(read_purchases(spark, tables_dir))


def markdown_band_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.markdown_band_return_rates(read_purchases(spark, tables_dir))


def repeat_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.repeat_imports(read_purchases(spark, tables_dir))


def reason_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.reason_trend_monthly(read_purchases(spark, tables_dir))


# Expected-result SQL (DuckDB dialect) stating what each job above returns, over views named
# after the tables.  The test suite compares every job with its statement.

RETURN_STATISTICS_SQL = """
SELECT count(*)::BIGINT AS total_records,
       count(*) FILTER (WHERE is_returned = 1)::BIGINT AS returned_records,
       coalesce(count(*) FILTER (WHERE is_returned = 1) / nullif(count(*), 0)::DOUBLE, 0.0) AS overall_return_rate,
       avg(markdown_percentage) AS avg_markdown_percentage,
       avg(customer_rating) AS avg_customer_rating,
       avg(current_price) AS avg_current_price
FROM purchase_history
"""

RETURN_REASONS_SQL = """
SELECT coalesce(return_reason, 'Unknown') AS return_reason, count(*)::BIGINT AS count
FROM purchase_history WHERE is_returned = 1
GROUP BY 1 ORDER BY count DESC, return_reason
"""

RETURN_RATE_BY_FIELD_SQL = """
SELECT field_name, value, return_rate, records FROM (
  SELECT 0 AS pos, 'category' AS field_name, category AS value, avg(is_returned) AS return_rate, count(*)::BIGINT AS records
  FROM purchase_history WHERE category IS NOT NULL GROUP BY category
  UNION ALL
  SELECT 1, 'season', season, avg(is_returned), count(*)::BIGINT FROM purchase_history WHERE season IS NOT NULL GROUP BY season
  UNION ALL
  SELECT 2, 'brand', brand, avg(is_returned), count(*)::BIGINT FROM purchase_history WHERE brand IS NOT NULL GROUP BY brand
  UNION ALL
  SELECT 3, 'size', size, avg(is_returned), count(*)::BIGINT FROM purchase_history WHERE size IS NOT NULL GROUP BY size
) ORDER BY pos, return_rate DESC, value
"""

TREND_DAILY_SQL = """
SELECT strftime(purchase_date, '%Y-%m-%d') AS bucket, avg(is_returned) AS return_rate, count(*)::BIGINT AS records
FROM purchase_history WHERE purchase_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TREND_WEEKLY_SQL = """
SELECT strftime(date_trunc('week', purchase_date), '%Y-%m-%d') || '/' ||
       strftime(date_trunc('week', purchase_date) + INTERVAL 6 DAY, '%Y-%m-%d') AS bucket,
       avg(is_returned) AS return_rate, count(*)::BIGINT AS records
FROM purchase_history WHERE purchase_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TREND_MONTHLY_SQL = """
SELECT strftime(purchase_date, '%Y-%m') AS bucket, avg(is_returned) AS return_rate, count(*)::BIGINT AS records
FROM purchase_history WHERE purchase_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DAYS_HELD_BY_CATEGORY_SQL = """
SELECT category, round_even(avg(return_date - purchase_date), 1) AS avg_days_held, count(*)::BIGINT AS returns
FROM purchase_history
WHERE is_returned = 1 AND category IS NOT NULL AND purchase_date IS NOT NULL AND return_date IS NOT NULL
GROUP BY category ORDER BY avg_days_held DESC, category
"""

KPI_SUMMARY_SQL = """
SELECT round_even(coalesce(100.0 * count(*) FILTER (WHERE is_returned = 1) / nullif(count(*), 0), 0.0), 1) AS return_pct,
       round_even(coalesce(100.0 * count(*) FILTER (WHERE is_returned <> 1) / nullif(count(*), 0), 0.0), 1) AS kept_pct,
       coalesce(""" + rounded_mean_sql("customer_rating", 1) + """, 0.0) AS avg_rating,
       coalesce(""" + rounded_mean_sql("current_price", 2) + """, 0.0) AS avg_price,
       count(*) FILTER (WHERE customer_rating >= 4)::BIGINT AS ratings_4_plus,
       count(DISTINCT category)::BIGINT AS categories,
       coalesce((SELECT coalesce(return_reason, 'Unknown') FROM purchase_history WHERE is_returned = 1
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'N/A') AS top_reason
FROM purchase_history
"""

TOP_BRANDS_SQL = """
SELECT row_number() OVER (ORDER BY return_pct DESC, brand)::INTEGER AS rank, brand, return_pct, records
FROM (SELECT brand, round_even(100.0 * avg(is_returned), 1) AS return_pct, count(*)::BIGINT AS records
      FROM purchase_history WHERE brand IS NOT NULL GROUP BY brand)
ORDER BY return_pct DESC, brand LIMIT 15
"""

NORMALISED_REASONS_SQL = r"""
SELECT regexp_replace(regexp_replace(lower(coalesce(return_reason, '')), '[\t\n\x{0B}\f\r \x{85}\p{Z}]+', ' ', 'g'),
                      '^ | $', '', 'g') AS reason_key,
       count(*)::BIGINT AS count
FROM purchase_history WHERE is_returned = 1 GROUP BY 1 ORDER BY count DESC, reason_key
"""

DATASET_STATUS_SQL = """
SELECT count(*)::BIGINT AS total_records,
       count(*) FILTER (WHERE is_returned = 1)::BIGINT AS returned_records,
       round_even(coalesce(100.0 * count(*) FILTER (WHERE is_returned = 1) / nullif(count(*), 0), 0.0), 1) AS return_pct
FROM purchase_history
"""

DATE_RANGE_SQL = """
SELECT 'purchase_date' AS date_column, min(purchase_date) AS min_date, max(purchase_date) AS max_date FROM purchase_history
UNION ALL
SELECT 'return_date', min(return_date), max(return_date) FROM purchase_history
"""

DISTINCT_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'category' AS column_name, category AS value FROM purchase_history WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT 'brand', brand FROM purchase_history WHERE brand IS NOT NULL
  UNION ALL SELECT DISTINCT 'season', season FROM purchase_history WHERE season IS NOT NULL
  UNION ALL SELECT DISTINCT 'size', size FROM purchase_history WHERE size IS NOT NULL
  UNION ALL SELECT DISTINCT 'color', color FROM purchase_history WHERE color IS NOT NULL
  UNION ALL SELECT DISTINCT 'product_id', product_id FROM purchase_history WHERE product_id IS NOT NULL
)
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE C)::INTEGER AS position FROM v
"""

PRODUCT_PROFILE_SQL = """
WITH base AS (
  SELECT product_id, count(*)::BIGINT AS records, count(*) FILTER (WHERE is_returned = 1)::BIGINT AS returns,
         """ + rounded_mean_sql("current_price", 2) + """ AS avg_price,
         """ + rounded_mean_sql("customer_rating", 1) + """ AS avg_rating,
         arg_min_null(category, id) AS category, arg_min_null(brand, id) AS brand
  FROM purchase_history WHERE product_id IS NOT NULL GROUP BY product_id
), reasons AS (
  SELECT product_id, return_reason, count(*) AS n FROM purchase_history
  WHERE is_returned = 1 AND product_id IS NOT NULL AND return_reason IS NOT NULL GROUP BY 1, 2
), top AS (
  SELECT product_id, return_reason AS top_reason FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, return_reason) AS rn FROM reasons) WHERE rn = 1
)
SELECT b.product_id, records, returns, round_even(100.0 * returns / records, 1) AS return_pct,
       avg_price, avg_rating,
       coalesce(t.top_reason, 'N/A') AS top_reason, category, brand
FROM base b LEFT JOIN top t USING (product_id)
"""

TOP_REASON_PER_PRODUCT_SQL = """
SELECT product_id, reason AS top_reason, n::BIGINT AS count FROM (
  SELECT product_id, reason, n, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, reason) AS rn FROM (
    SELECT product_id, coalesce(return_reason, 'Not recorded') AS reason, count(*) AS n
    FROM purchase_history WHERE is_returned = 1 AND product_id IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1
"""

PRODUCT_CATALOG_SQL = """
SELECT product_id, category, brand, season, size, color, original_price, markdown_percentage, current_price,
       stock_quantity, customer_rating
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY id) AS rn
      FROM purchase_history WHERE product_id IS NOT NULL)
WHERE rn = 1
"""

RETURN_REASON_AUDIT_SQL = r"""
SELECT id, CASE WHEN is_returned = 1 THEN 'missing_reason' ELSE 'unexpected_reason' END AS violation
FROM (SELECT id, is_returned,
             return_reason IS NOT NULL AND
             length(regexp_replace(return_reason, '^[\t\n\x{0B}\f\r \x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}]+$', '', 'g')) > 0
               AS present
      FROM purchase_history)
WHERE (is_returned = 1 AND NOT present) OR (is_returned = 0 AND present)
"""

PRODUCT_LOOKUP_SQL = """
SELECT * FROM purchase_history WHERE product_id = 'AP900000000' ORDER BY id LIMIT 50
"""

PREVIEW_ROWS_SQL = """
SELECT *, (SELECT count(*) FROM purchase_history)::BIGINT AS total_rows FROM purchase_history ORDER BY id LIMIT 10
"""

FEATURE_VALUES_SQL = """
SELECT id, category, brand, season, size, color, original_price, markdown_percentage, current_price,
       stock_quantity, customer_rating
FROM purchase_history
"""

MARKDOWN_BAND_RETURN_RATES_SQL = """
SELECT (floor(markdown_percentage / 10) * 10)::INTEGER AS band_start, (floor(markdown_percentage / 10) * 10 + 10)::INTEGER AS band_end,
       avg(is_returned) AS return_rate, count(*)::BIGINT AS records
FROM purchase_history WHERE markdown_percentage IS NOT NULL AND NOT isnan(markdown_percentage)
GROUP BY 1, 2 ORDER BY 1
"""

REPEAT_IMPORTS_SQL = """
SELECT id, first_id FROM (
  SELECT id, min(id) OVER (PARTITION BY product_id, category, brand, season, size, color, original_price,
                                        markdown_percentage, current_price, purchase_date, stock_quantity,
                                        customer_rating, is_returned, return_reason, return_date) AS first_id
  FROM purchase_history)
WHERE id > first_id
"""

REASON_TREND_MONTHLY_SQL = r"""
WITH c AS (
  SELECT strftime(purchase_date, '%Y-%m') AS bucket,
         regexp_replace(regexp_replace(lower(coalesce(return_reason, '')), '[\t\n\x{0B}\f\r \x{85}\p{Z}]+', ' ', 'g'),
                        '^ | $', '', 'g') AS reason_key,
         count(*)::BIGINT AS returns
  FROM purchase_history WHERE is_returned = 1 AND purchase_date IS NOT NULL GROUP BY 1, 2
)
SELECT bucket, reason_key, returns, returns / sum(returns) OVER (PARTITION BY bucket) AS share FROM c
"""
