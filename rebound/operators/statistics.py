"""Return analytics: headline statistics, reasons, breakdowns, trends and days held.

Each operator is one scan, one map-side partial aggregate and one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebound.functions import exact_mean, normalise_reason, round_half_even, rounded_quotient, safe_ratio
from rebound.operators.ordering import row_positions

def returned() -> Column:
    """Rows whose item was returned."""
    return F.col("is_returned") == 1

BREAKDOWN_FIELDS: tuple[str, ...] = ("category", "season", "brand", "size")
STATISTICS_COLUMNS: tuple[str, ...] = (
    "total_records",
    "returned_records",
    "overall_return_rate",
    "avg_markdown_percentage",
    "avg_customer_rating",
    "avg_current_price",
)


def statistics_aggregates() -> list[Column]:
    """Aggregates of the headline statistics; finish with :func:`finish_statistics`."""
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(returned()).alias("returned_records"),
        F.avg("markdown_percentage").alias("avg_markdown_percentage"),
        F.avg("customer_rating").alias("avg_customer_rating"),
        F.avg("current_price").alias("avg_current_price"),
    ]


def finish_statistics(agg: DataFrame, *keys: str) -> DataFrame:
    return agg.select(
        *keys,
        F.col("total_records").cast("bigint").alias("total_records"),
        F.col("returned_records").cast("bigint").alias("returned_records"),
        safe_ratio("returned_records", "total_records").alias("overall_return_rate"),
        "avg_markdown_percentage",
        "avg_customer_rating",
        "avg_current_price",
    )


def return_statistics(purchases: DataFrame) -> DataFrame:
    """One row: rows, returned rows, return rate (0.0 when empty) and mean markdown,
    rating and paid price over non-NULL values (NULL when there are none)."""
    return finish_statistics(purchases.agg(*statistics_aggregates()))


def return_reasons(purchases: DataFrame) -> DataFrame:
    """Returned rows counted by exact reason text; NULL counts as 'Unknown'."""
    return (
        purchases.where(returned())
        .groupBy(F.coalesce("return_reason", F.lit("Unknown")).alias("return_reason"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "return_reason")
    )


def reason_key_counts(purchases: DataFrame) -> DataFrame:
    """Returned rows counted by reason after folding case and white space."""
    return (
        purchases.where(returned())
        .groupBy(normalise_reason(F.col("return_reason")).alias("reason_key"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "reason_key")
    )


def return_rate_by_field(purchases: DataFrame, fields: tuple[str, ...] = BREAKDOWN_FIELDS) -> DataFrame:
    """Return rate and rows per non-NULL value of each field, from a single scan.

    Every row is expanded into one (field_name, value) pair per field and aggregated once,
    so four breakdowns share one scan and one shuffle.
    """
    pairs = F.array(
        *[F.struct(F.lit(i).alias("pos"), F.lit(f).alias("field_name"), F.col(f).cast("string").alias("value"))
          for i, f in enumerate(fields)]
    )
    exploded = purchases.select(F.explode(pairs).alias("p"), "is_returned").where(F.col("p.value").isNotNull())
    return (
        exploded.groupBy("p.pos", "p.field_name", "p.value")
        .agg(F.avg("is_returned").alias("return_rate"), F.count(F.lit(1)).alias("records"))
        .orderBy("pos", F.desc("return_rate"), "value")
        .drop("pos")
    )


def rate_for_field(purchases: DataFrame, field: str) -> DataFrame:
    """Return rate and rows per non-NULL value of one column, rate descending."""
    return (
        purchases.where(F.col(field).isNotNull())
        .groupBy(field)
        .agg(F.avg("is_returned").alias("return_rate"), F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("return_rate"), field)
    )


def period_label(day: Column, granularity: str) -> Column:
    """'yyyy-MM-dd' (daily), 'Monday/Sunday' (weekly) or 'yyyy-MM' (monthly, the default)."""
    if granularity == "daily":
        return F.date_format(day, "yyyy-MM-dd")
    if granularity == "weekly":
        monday = F.trunc(day, "week")
        return F.concat(F.date_format(monday, "yyyy-MM-dd"), F.lit("/"), F.date_format(F.date_add(monday, 6), "yyyy-MM-dd"))
    return F.date_format(day, "yyyy-MM")


def return_trend(purchases: DataFrame, granularity: str = "monthly") -> DataFrame:
    """Return rate and rows per purchase period; NULL dates dropped, gaps not filled."""
    return (
        purchases.where(F.col("purchase_date").isNotNull())
        .groupBy(period_label(F.col("purchase_date"), granularity).alias("bucket"))
        .agg(F.avg("is_returned").alias("return_rate"), F.count(F.lit(1)).alias("records"))
        .orderBy("bucket")
    )


def days_held_by_category(purchases: DataFrame) -> DataFrame:
    """Mean days from purchase to return per category for returned rows (1 decimal)."""
    return (
        purchases.where(
            returned()
            & F.col("category").isNotNull()
            & F.col("purchase_date").isNotNull()
            & F.col("return_date").isNotNull()
        )
        .groupBy("category")
        .agg(
            F.avg(F.datediff("return_date", "purchase_date")).alias("mean_days"),
            F.count(F.lit(1)).alias("returns"),
        )
        .select("category", round_half_even("mean_days", 1).alias("avg_days_held"), "returns")
        .orderBy(F.desc("avg_days_held"), "category")
    )


def dataset_status(purchases: DataFrame) -> DataFrame:
    """Rows, returned rows and return percentage (1 decimal) of the whole table."""
    agg = purchases.agg(F.count(F.lit(1)).alias("total_records"), F.count_if(returned()).alias("returned_records"))
    return agg.select(
        "total_records",
        "returned_records",
        F.coalesce(rounded_quotient(F.col("returned_records") * 100, "total_records", 1), F.lit(0.0)).alias("return_pct"),
    )


def top_value(counts: DataFrame, value: str, count: str = "count") -> Column:
    """Aggregate that picks the most frequent value, ties to the smallest value."""
    return F.min_by(F.col(value), F.struct(-F.col(count), F.col(value)))


def kpi_summary(purchases: DataFrame) -> DataFrame:
    """KPI card values: return and kept %, mean rating and price, ratings of 4 or more,
    distinct categories and the top reason ('N/A' when nothing is returned).

    One scan, aggregated by (category, reason of a returned row); the small result gets each
    reason's total across categories and is rolled up to the single card row.
    """
    decimal = "decimal(24,6)"
    groups = purchases.groupBy(
        "category", F.when(returned(), F.coalesce("return_reason", F.lit("Unknown"))).alias("reason")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(returned()).alias("r"),
        F.sum(F.col("customer_rating").try_cast(decimal)).alias("rating_sum"),
        F.count("customer_rating").alias("rating_n"),
        F.sum(F.col("current_price").try_cast(decimal)).alias("price_sum"),
        F.count("current_price").alias("price_n"),
        F.count_if(F.col("customer_rating") >= 4).alias("ratings_4_plus"),
    )
    # Reason totals over categories: each window partition holds one reason's few category rows.
    with_totals = groups.withColumn("reason_total", F.sum("r").over(Window.partitionBy("reason")))
    agg = with_totals.agg(
        F.min_by(
            F.col("reason"), F.when(F.col("reason").isNotNull(), F.struct(-F.col("reason_total"), F.col("reason")))
        ).alias("top_reason"),
        F.sum("n").alias("n"),
        F.sum("r").alias("r"),
        rounded_quotient(F.sum("rating_sum"), F.sum("rating_n"), 1).alias("rating"),
        rounded_quotient(F.sum("price_sum"), F.sum("price_n"), 2).alias("price"),
        F.sum("ratings_4_plus").alias("ratings_4_plus"),
        F.count_distinct("category").alias("categories"),
    )
    return agg.select(
        F.coalesce(rounded_quotient(F.col("r") * 100, "n", 1), F.lit(0.0)).alias("return_pct"),
        F.coalesce(rounded_quotient((F.col("n") - F.col("r")) * 100, "n", 1), F.lit(0.0)).alias("kept_pct"),
        F.coalesce("rating", F.lit(0.0)).alias("avg_rating"),
        F.coalesce("price", F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.col("ratings_4_plus"), F.lit(0)).cast("bigint").alias("ratings_4_plus"),
        F.col("categories").cast("bigint").alias("categories"),
        F.coalesce("top_reason", F.lit("N/A")).alias("top_reason"),
    )


def top_brands(purchases: DataFrame, top_n: int = 15) -> DataFrame:
    """The ``top_n`` brands by return % (rounded to 1 decimal before ranking)."""
    ranked = (
        purchases.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.sum("is_returned").alias("returned"), F.count(F.lit(1)).alias("records"))
        .select("brand", rounded_quotient(F.col("returned") * 100, "records", 1).alias("return_pct"), "records")
        .orderBy(F.desc("return_pct"), "brand")
        .limit(top_n)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("return_pct"), "brand"))
    return ranked.select(rank.cast("int").alias("rank"), "brand", "return_pct", "records").orderBy("rank")


def date_range(purchases: DataFrame, columns: tuple[str, ...] = ("purchase_date", "return_date")) -> DataFrame:
    """Earliest and latest value of each date column over the whole table."""
    for c in columns:
        if c not in ("purchase_date", "return_date"):
            raise ValueError(f"not a date column of the purchase table: {c}")
    agg = purchases.agg(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("date_column"), F.col(c).lo.alias("min_date"), F.col(c).hi.alias("max_date")) for c in columns])
    return agg.select(F.inline(pairs))


def distinct_values(purchases: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Sorted distinct non-NULL values of filterable columns with their 1-based position.

    Positions come from a distributed running count, so a column with millions of distinct
    values (product codes) is never sorted inside one task.
    """
    from rebound.schema import FILTER_DIMENSIONS

    for c in columns:
        if c not in FILTER_DIMENSIONS:
            raise ValueError(f"not a filterable column: {c}")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    values = (
        purchases.select(F.explode(pairs).alias("p"))
        .select("p.column_name", "p.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    positioned = row_positions(values, ["column_name", "value"], "global_position")
    starts = positioned.groupBy("column_name").agg(F.min("global_position").alias("start"))
    return (
        positioned.join(F.broadcast(starts), "column_name")
        .select(
            "column_name",
            "value",
            (F.col("global_position") - F.col("start") + 1).cast("int").alias("position"),
        )
    )


# Markdown bands are 10 points wide; values outside 0..100 keep their own band.
MARKDOWN_BAND_WIDTH = 10


def markdown_band_return_rates(purchases: DataFrame, width: int = MARKDOWN_BAND_WIDTH) -> DataFrame:
    """Return rate and rows per markdown band [b, b + width), NULL markdown left out.

    Shows how the depth of a discount relates to returns; bands are labelled by their
    lower edge.
    """
    band = (F.floor(F.col("markdown_percentage") / F.lit(width)) * F.lit(width)).cast("int")
    return (
        purchases.where(F.col("markdown_percentage").isNotNull() & ~F.isnan("markdown_percentage"))
        .groupBy(band.alias("band_start"))
        .agg(F.avg("is_returned").alias("return_rate"), F.count(F.lit(1)).alias("records"))
        .select("band_start", (F.col("band_start") + F.lit(width)).alias("band_end"), "return_rate", "records")
        .orderBy("band_start")
    )


def reason_trend_monthly(purchases: DataFrame) -> DataFrame:
    """Per purchase month and folded reason: returned rows and their share of that month's
    returns, to see whether a reason is rising.  NULL purchase dates are left out."""
    counts = (
        purchases.where(returned() & F.col("purchase_date").isNotNull())
        .groupBy(
            period_label(F.col("purchase_date"), "monthly").alias("bucket"),
            normalise_reason(F.col("return_reason")).alias("reason_key"),
        )
        .agg(F.count(F.lit(1)).alias("returns"))
    )
    totals = counts.groupBy("bucket").agg(F.sum("returns").alias("month_returns"))
    return (
        counts.join(totals, "bucket")
        .select("bucket", "reason_key", "returns", (F.col("returns") / F.col("month_returns")).alias("share"))
        .orderBy("bucket", F.desc("returns"), "reason_key")
    )
