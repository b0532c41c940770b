"""Whole-dashboard results as long tables (section, item, metric, value) from one scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.functions import rounded_quotient
from rebound.operators.statistics import period_label, returned

SECTIONS = ("statistics", "return_reasons", "trend_monthly", "rate_by_category")


def dashboard_bundle(purchases: DataFrame) -> DataFrame:
    """Statistics, reasons, monthly trend and rate by category in one pass.

    Each purchase row is expanded into the (section, item) groups it belongs to and one
    aggregation computes all of them, so the table is scanned once and shuffled once.  A
    zero-weight seed row keeps the statistics section present on an empty table.
    """
    spark = purchases.sparkSession
    def key(section: str, item) -> F.Column:
        return F.struct(F.lit(section).cast("string").alias("section"), item.cast("string").alias("item"))

    keys = F.array(
        key("statistics", F.lit(None)),
        F.when(returned(), key("return_reasons", F.coalesce("return_reason", F.lit("Unknown")))),
        F.when(F.col("purchase_date").isNotNull(), key("trend_monthly", period_label(F.col("purchase_date"), "monthly"))),
        F.when(F.col("category").isNotNull(), key("rate_by_category", F.col("category"))),
    )
    measures = ["is_returned", "markdown_percentage", "customer_rating", "current_price"]
    rows = purchases.select(F.explode(keys).alias("k"), F.lit(1).alias("w"), *measures).where(F.col("k").isNotNull())
    seed = spark.range(1).select(
        key("statistics", F.lit(None)).alias("k"),
        F.lit(0).alias("w"),
        *[F.lit(None).cast("int" if m == "is_returned" else "double").alias(m) for m in measures],
    )
    agg = rows.unionByName(seed).groupBy("k.section", "k.item").agg(
        F.sum("w").alias("records"),
        F.count_if(returned()).alias("returned"),
        F.avg("markdown_percentage").alias("avg_markdown_percentage"),
        F.avg("customer_rating").alias("avg_customer_rating"),
        F.avg("current_price").alias("avg_current_price"),
    )
    rate = F.coalesce(F.try_divide(F.col("returned").cast("double"), F.col("records").cast("double")), F.lit(0.0))

    def metric(name: str, value) -> F.Column:
        return F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"))

    statistics_metrics = F.array(
        metric("total_records", F.col("records")),
        metric("returned_records", F.col("returned")),
        metric("overall_return_rate", rate),
        metric("avg_markdown_percentage", F.col("avg_markdown_percentage")),
        metric("avg_customer_rating", F.col("avg_customer_rating")),
        metric("avg_current_price", F.col("avg_current_price")),
    )
    rate_metrics = F.array(metric("return_rate", rate), metric("records", F.col("records")))
    metrics = (
        F.when(F.col("section") == "statistics", statistics_metrics)
        .when(F.col("section") == "return_reasons", F.array(metric("count", F.col("records"))))
        .otherwise(rate_metrics)
    )
    return agg.select("section", "item", F.inline(metrics))


PANEL_FIELDS = ("category", "season", "brand", "size")


def panel_aggregates(purchases: DataFrame) -> DataFrame:
    """Everything a dashboard refresh needs, aggregated by (section, item) in one pass.

    Sections: 'all' (one row), 'category', 'season', 'brand', 'size', 'month', 'reason'
    (returned rows, NULL as 'Unknown') and 'held' (returned rows with both dates, by
    category).  Rating and price are also summed as decimals, so the means rounded for
    display are exact.  The result has one row per distinct value of the listed columns.
    """
    spark = purchases.sparkSession

    def key(section: str, item) -> Column:
        return F.struct(F.lit(section).alias("section"), item.cast("string").alias("item"))

    keys = F.array(
        key("all", F.lit(None)),
        *[F.when(F.col(f).isNotNull(), key(f, F.col(f))) for f in PANEL_FIELDS],
        F.when(F.col("purchase_date").isNotNull(), key("month", period_label(F.col("purchase_date"), "monthly"))),
        F.when(returned(), key("reason", F.coalesce("return_reason", F.lit("Unknown")))),
        F.when(
            returned() & F.col("category").isNotNull() & F.col("purchase_date").isNotNull() & F.col("return_date").isNotNull(),
            key("held", F.col("category")),
        ),
    )
    decimal = "decimal(24,6)"
    rows = purchases.select(
        F.explode(keys).alias("k"),
        F.lit(1).alias("w"),
        "is_returned",
        F.col("markdown_percentage").alias("md"),
        F.col("customer_rating").alias("rating"),
        F.col("current_price").alias("price"),
        F.datediff("return_date", "purchase_date").alias("days"),
    ).where(F.col("k").isNotNull())
    seed = spark.range(1).select(
        key("all", F.lit(None)).alias("k"), F.lit(0).alias("w"), F.lit(None).cast("int").alias("is_returned"),
        *[F.lit(None).cast("double").alias(c) for c in ("md", "rating", "price")], F.lit(None).cast("int").alias("days"),
    )
    return rows.unionByName(seed).groupBy(F.col("k.section").alias("section"), F.col("k.item").alias("item")).agg(
        F.sum("w").cast("bigint").alias("records"),
        F.count_if(returned()).alias("returned"),
        F.avg("md").alias("md_mean"),
        F.avg("rating").alias("rating_mean"),
        F.avg("price").alias("price_mean"),
        F.sum(F.col("rating").try_cast(decimal)).alias("rating_sum"), F.count("rating").alias("rating_n"),
        F.sum(F.col("price").try_cast(decimal)).alias("price_sum"), F.count("price").alias("price_n"),
        F.count_if(F.col("rating") >= 4).alias("ratings_4_plus"),
        F.sum("days").alias("days_sum"),
    )


def _metrics(df: DataFrame, section: str, item: Column, pairs: list[tuple[str, Column]]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value")) for m, v in pairs])
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(arr))


def dashboard_panels(aggregates: DataFrame, kpi_targets: DataFrame, top_n_brands: int = 15) -> DataFrame:
    """Every panel of a refresh as (section, item, metric, value), from ``panel_aggregates``.

    ``aggregates`` is small (one row per listed value), so each panel is a cheap query over it.
    """
    from functools import reduce

    from pyspark.sql import Window

    from rebound.operators.kpi import kpi_status

    whole = aggregates.where(F.col("section") == "all")
    rate = F.coalesce(F.try_divide(F.col("returned").cast("double"), F.col("records").cast("double")), F.lit(0.0))
    reasons = aggregates.where(F.col("section") == "reason")
    top_reason = reasons.agg(F.min_by(F.col("item"), F.struct(-F.col("records"), F.col("item")))).scalar()
    categories = aggregates.where(F.col("section") == "category").agg(F.count(F.lit(1))).scalar()
    cards = whole.select(
        F.coalesce(rounded_quotient(F.col("returned") * 100, "records", 1), F.lit(0.0)).alias("return_pct"),
        F.coalesce(rounded_quotient((F.col("records") - F.col("returned")) * 100, "records", 1), F.lit(0.0)).alias("kept_pct"),
        F.coalesce(rounded_quotient("rating_sum", "rating_n", 1), F.lit(0.0)).alias("avg_rating"),
        F.coalesce(rounded_quotient("price_sum", "price_n", 2), F.lit(0.0)).alias("avg_price"),
        F.col("ratings_4_plus").cast("bigint").alias("ratings_4_plus"),
        categories.cast("bigint").alias("categories"),
        F.coalesce(top_reason, F.lit("N/A")).alias("top_reason"),
        F.col("records").alias("records"),
    )
    status = kpi_status(cards, kpi_targets)
    parts = [
        _metrics(whole, "statistics", F.lit(None), [
            ("total_records", F.col("records")),
            ("returned_records", F.col("returned")),
            ("overall_return_rate", rate),
            ("avg_markdown_percentage", F.col("md_mean")),
            ("avg_customer_rating", F.col("rating_mean")),
            ("avg_current_price", F.col("price_mean")),
        ]),
        _metrics(cards, "kpi_cards", F.col("top_reason"), [
            (c, F.col(c)) for c in ("return_pct", "kept_pct", "avg_rating", "avg_price", "ratings_4_plus", "categories")
        ]),
        status.select(
            F.lit("kpi_status").alias("section"),
            F.concat_ws(":", "target_set_id", "kpi", "status").alias("item"),
            F.lit("target").alias("metric"),
            F.col("target").cast("double").alias("value"),
        ),
        _metrics(reasons, "return_reasons", F.col("item"), [("count", F.col("records"))]),
        _metrics(aggregates.where(F.col("section") == "month"), "trend_monthly", F.col("item"),
                 [("return_rate", rate), ("records", F.col("records"))]),
    ]
    for f in PANEL_FIELDS:
        parts.append(
            _metrics(aggregates.where(F.col("section") == f), f"rate_by_{f}", F.col("item"),
                     [("return_rate", rate), ("records", F.col("records"))])
        )
    brands = aggregates.where(F.col("section") == "brand").select(
        F.col("item").alias("brand"), F.coalesce(rounded_quotient(F.col("returned") * 100, "records", 1), F.lit(0.0)).alias("return_pct"), "records"
    ).orderBy(F.desc("return_pct"), "brand").limit(top_n_brands)
    ranked = brands.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("return_pct"), "brand")))
    parts.append(_metrics(ranked, "top_brands", F.col("brand"),
                          [("rank", F.col("rank")), ("return_pct", F.col("return_pct")), ("records", F.col("records"))]))
    held = aggregates.where(F.col("section") == "held")
    parts.append(_metrics(held, "days_held", F.col("item"), [
        ("avg_days_held", F.bround(F.col("days_sum") / F.col("records").cast("double"), 1)),
        ("returns", F.col("records")),
    ]))
    return reduce(DataFrame.unionByName, parts)
