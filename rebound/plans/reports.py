"""Report exports and ad hoc SQL over the purchase table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.context import run_dir
from rebound.functions import rounded_quotient
from rebound.operators import filters, policy, risk, statistics
from rebound.operators.filters import PurchaseFilter
from rebound.plans.dashboard import EXAMPLE_FILTER_ID, EXAMPLE_TARGET_SET
from rebound.schema import PURCHASE_SCHEMA
from rebound.sources.export import read_csv, write_csv
from rebound.sources.tables import read_filter_sets, read_kpi_targets, read_purchases, read_scenarios


def csv_export(spark: SparkSession, tables_dir: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Export the purchase table as CSV and return the folder read back."""
    folder = run_dir(spark, "csv_export")
    write_csv(read_purchases(spark, tables_dir), folder, sep, header)
    return read_csv(spark, folder, PURCHASE_SCHEMA, sep, header)


CSV_EXPORT_SQL = "SELECT * FROM purchase_history"


def _fmt(value: Column, digits: int) -> Column:
    return F.format_string(f"%.{digits}f", F.bround(value.cast("double"), digits))


def _items(df: DataFrame, section: str, order: int, sort_key: Column, item: Column, pairs: list[tuple[str, Column]]) -> DataFrame:
    """Rows of one report section: a sort position key, the item and its text metrics."""
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("string").alias("value")) for m, v in pairs])
    return df.select(
        F.lit(section).alias("section"),
        F.lit(order).alias("section_order"),
        sort_key.cast("double").alias("sort_key"),
        item.cast("string").alias("item"),
        metrics.alias("metrics"),
    )


def summary_report(purchases: DataFrame, kpi_targets: DataFrame, filter_text: str, generated_at: dt.datetime) -> DataFrame:
    """The dashboard summary as (section, position, item, metric, value) text rows.

    Markdown and price carry 2 decimals, rates and rating 1.  The purchase rows are scanned
    once (``panel_aggregates``); items are numbered within their section by a distributed
    running count, since the reasons section grows with the free text customers type.
    """
    from rebound.context import ensure_checkpoint_dir
    from rebound.operators.dashboard import PANEL_FIELDS, panel_aggregates
    from rebound.operators.kpi import kpi_status
    from rebound.operators.ordering import row_positions

    spark = purchases.sparkSession
    ensure_checkpoint_dir(spark)
    agg = panel_aggregates(purchases).checkpoint(eager=True)
    rate = F.coalesce(F.try_divide(F.col("returned").cast("double"), F.col("records").cast("double")), F.lit(0.0))
    reasons = agg.where(F.col("section") == "reason")
    top_reason = reasons.agg(F.min_by(F.col("item"), F.struct(-F.col("records"), F.col("item")))).scalar()
    whole = agg.where(F.col("section") == "all")

    return_pct = F.coalesce(rounded_quotient(F.col("returned") * 100, "records", 1), F.lit(0.0))
    cards = whole.select(
        return_pct.alias("return_pct"),
        F.coalesce(rounded_quotient((F.col("records") - F.col("returned")) * 100, "records", 1), F.lit(0.0)).alias("kept_pct"),
        F.coalesce(rounded_quotient("rating_sum", "rating_n", 1), F.lit(0.0)).alias("avg_rating"),
        F.col("records"),
    )
    status = kpi_status(cards, kpi_targets)
    sections = [
        _items(whole, "statistics", 1, F.lit(0), F.lit(None), [
            ("total_records", F.col("records")),
            ("returned_records", F.col("returned")),
            ("return_rate_pct", _fmt(return_pct, 1)),
            ("avg_markdown_pct", _fmt(F.col("md_mean"), 2)),
            ("avg_rating", _fmt(rounded_quotient("rating_sum", "rating_n", 1), 1)),
            ("avg_price", _fmt(rounded_quotient("price_sum", "price_n", 2), 2)),
            ("top_reason", F.coalesce(top_reason, F.lit("N/A"))),
        ]),
        _items(status, "kpi", 2, F.lit(0), F.col("kpi"), [
            ("current", F.col("current_value")), ("target", F.col("target")), ("status", F.col("status")),
        ]),
    ]
    for i, field in enumerate(PANEL_FIELDS):
        sections.append(
            _items(agg.where(F.col("section") == field), f"rate_by_{field}", 3 + i, -rate, F.col("item"),
                   [("return_rate_pct", _fmt(return_pct, 1)), ("records", F.col("records"))])
        )
    sections.append(_items(reasons, "return_reasons", 7, -F.col("records"), F.col("item"), [("count", F.col("records"))]))
    sections.append(
        _items(agg.where(F.col("section") == "month"), "monthly_trend", 8, F.lit(0), F.col("item"),
               [("return_rate_pct", _fmt(return_pct, 1)), ("records", F.col("records"))])
    )
    items = reduce(DataFrame.unionByName, sections)
    positioned = row_positions(items, ["section_order", "sort_key", "item"], "global_position")
    starts = positioned.groupBy("section").agg(F.min("global_position").alias("start"))
    body = positioned.join(F.broadcast(starts), "section").select(
        "section",
        (F.col("global_position") - F.col("start") + 1).cast("int").alias("position"),
        "item",
        F.inline("metrics"),
    )
    header = spark.createDataFrame(
        [("report", 1, None, "generated_at", generated_at.isoformat(timespec="seconds")), ("report", 2, None, "filters", filter_text)],
        "section string, position int, item string, metric string, value string",
    )
    return header.unionByName(body)


def summary_export(
    spark: SparkSession,
    tables_dir: str,
    filter_id: str = EXAMPLE_FILTER_ID,
    target_set: str = EXAMPLE_TARGET_SET,
    generated_at: dt.datetime = dt.datetime(2026, 1, 15, 9, 0, 0),
) -> DataFrame:
    """Write the fully quoted summary CSV under a saved filter and return it read back."""
    saved = dict(filters.saved_filters(read_filter_sets(spark, tables_dir).where(F.col("filter_id") == filter_id)))
    chosen = saved.get(filter_id, PurchaseFilter())
    described = ", ".join(f"{k}={v}" for k, v in vars(chosen).items() if v not in (None, "")) or "none"
    purchases = chosen.apply(read_purchases(spark, tables_dir))
    targets = read_kpi_targets(spark, tables_dir).where(F.col("target_set_id") == target_set)
    report = summary_report(purchases, targets, described, generated_at)
    folder = run_dir(spark, "summary_export")
    write_csv(report, folder, quote_all=True)
    return read_csv(spark, folder, report.schema)


def report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the statistics, reasons, high-risk products and policy-result reports.

    High-risk products come from the current saved model (trained first if none is
    saved); the policy result is for the first valid saved scenario.  Returns one row per
    report with its folder and row count as read back.
    """
    from rebound.plans import models
    from rebound.plans.ingest import model_registry

    purchases = read_purchases(spark, tables_dir)
    if model_registry(spark, tables_dir).current() is None:
        models.train_risk_model(spark, tables_dir).collect()
    scored = models.scored_purchases(spark, tables_dir)
    scenarios = policy.valid_scenarios(read_scenarios(spark, tables_dir))[:1]
    reports = {
        "statistics": statistics.return_statistics(purchases),
        "return_reasons": statistics.return_reasons(purchases),
        "high_risk_products": risk.high_risk_products(scored, 10),
        "policy_result": policy.policy_impact(purchases, scenarios),
    }
    base = run_dir(spark, "report_tables")
    rows = []
    for name, df in reports.items():
        folder = f"{base}/{name}"
        write_csv(df, folder)
        rows.append((name, folder, read_csv(spark, folder, df.schema).count()))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")


# An example ad hoc question: return rate by season for purchases at or above a price,
# within a date range, asked as parameterised SQL over the purchase table.
EXAMPLE_SQL = """
SELECT season, count(*) AS records, avg(is_returned) AS return_rate
FROM {purchases}
WHERE current_price >= :min_price AND purchase_date BETWEEN :date_from AND :date_to AND season IS NOT NULL
GROUP BY season
ORDER BY return_rate DESC, season
"""
EXAMPLE_ARGS = {"min_price": 50.0, "date_from": dt.date(2024, 1, 1), "date_to": dt.date(2024, 12, 31)}


def run_sql(spark: SparkSession, purchases: DataFrame, statement: str, args: dict | None = None) -> DataFrame:
    """Run a parameterised SQL statement; ``{purchases}`` names the purchase rows and
    ``:name`` markers are bound from ``args`` (never spliced into the text)."""
    return spark.sql(statement, args=args or {}, purchases=purchases)


def sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_sql(spark, read_purchases(spark, tables_dir), EXAMPLE_SQL, EXAMPLE_ARGS)


SQL_QUERY_SQL = """
SELECT season, count(*)::BIGINT AS records, avg(is_returned) AS return_rate
FROM purchase_history
WHERE current_price >= 50.0 AND purchase_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND season IS NOT NULL
GROUP BY season
"""
