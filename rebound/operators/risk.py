"""Ranking products by predicted return risk, and turning scores into actions.

Every operator takes purchase rows carrying a ``risk_score`` column (the probability of a
return), whatever produced it.  Rankings are per-product partial aggregates followed by a
bounded top-k (``TakeOrderedAndProject``); only the k winners are joined to anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebound.functions import predicted_flag, risk_band, round_half_even, rounded_quotient

NO_RETURNS = "No returns yet"


def _first_known(column: str) -> F.Column:
    """Aggregate: the column's value on the lowest-id row where it is not NULL."""
    return F.min_by(F.col(column), F.when(F.col(column).isNotNull(), F.col("id")))


def product_risk(scored: DataFrame) -> DataFrame:
    """Per product: unrounded mean risk score."""
    return (
        scored.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.avg("risk_score").alias("mean_risk"))
    )


def high_risk_products(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` products by mean risk score (ties by product id)."""
    top = product_risk(scored).orderBy(F.desc("mean_risk"), "product_id").limit(top_n)
    rank = F.row_number().over(Window.orderBy(F.desc("mean_risk"), "product_id"))
    return top.select(rank.cast("int").alias("rank"), "product_id", F.col("mean_risk").alias("avg_risk_score"))


NOT_RECORDED = "Not recorded"


def _reason_groups(ranked: DataFrame, with_reasons: bool = True) -> DataFrame:
    """Rows aggregated by (product, reason of a returned row; NULL as 'Not recorded').

    Everything the risk views need is carried: ``mean_risk``, return counts, decimal sums
    for exact means, and for each attribute its first non-NULL value with that row's id.
    """
    decimal = "decimal(24,6)"
    reason = F.when(F.col("is_returned") == 1, F.coalesce("return_reason", F.lit(NOT_RECORDED)))
    if not with_reasons:
        reason = F.lit(None).cast("string")
    aggs = [F.count_if(F.col("is_returned") == 1).alias("r")]
    for column in ("category", "brand", "season"):
        known = F.when(F.col(column).isNotNull(), F.col("id"))
        aggs += [F.min_by(F.col(column), known).alias(column), F.min(known).alias(f"{column}_id")]
    for column, name in (("current_price", "price"), ("markdown_percentage", "markdown"), ("customer_rating", "rating")):
        aggs += [F.sum(F.col(column).try_cast(decimal)).alias(f"{name}_sum"), F.count(column).alias(f"{name}_n")]
    return ranked.groupBy("product_id", "mean_risk", reason.alias("reason")).agg(*aggs)


def _details(scored: DataFrame, top_n: int, with_reasons: bool = True) -> DataFrame:
    """Top products with first known attributes, exact means and (optionally) top reason;
    keeps ``mean_risk`` (unrounded) and ``rank``.

    Products are ranked by their scores alone, and only the rows of the top ones are read further:
    aggregating texts would make each task sort all its rows in memory."""
    means = scored.where(F.col("product_id").isNotNull()).groupBy("product_id").agg((F.sum("risk_score") / F.count(F.lit(1))).alias("mean_risk"))
    top = means.orderBy(F.desc("mean_risk"), "product_id").limit(top_n)
    groups = _reason_groups(scored.join(F.broadcast(top), "product_id"), with_reasons)
    rank_reason = F.when(F.col("reason").isNotNull(), F.struct(-F.col("r"), F.col("reason")))

    def exact(name: str) -> F.Column:
        return rounded_quotient(F.sum(f"{name}_sum"), F.sum(f"{name}_n"), 2)

    details = groups.groupBy("product_id", "mean_risk").agg(
        *[F.min_by(F.col(c), F.col(f"{c}_id")).alias(c) for c in ("category", "brand", "season")],
        exact("price").alias("avg_price"),
        exact("markdown").alias("avg_markdown"),
        exact("rating").alias("avg_rating"),
        F.min_by("reason", rank_reason).alias("top_reason"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("mean_risk"), "product_id"))
    return (
        details.withColumn("rank", rank.cast("int"))
        .withColumn("avg_risk_score", round_half_even("mean_risk", 4))
        .withColumn("top_reason", F.coalesce("top_reason", F.lit(NO_RETURNS)))
    )


DETAIL_COLUMNS = ["product_id", "avg_risk_score", "category", "brand", "season", "avg_price", "avg_markdown", "avg_rating"]


def high_risk_details(scored: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` riskiest products with first known category, brand and season, and
    mean price, markdown and rating; risk rounded to 4 decimals and means to 2 after ranking."""
    return _details(scored, top_n, with_reasons=False).select("rank", *DETAIL_COLUMNS).orderBy("rank")


def risk_with_top_reason(scored: DataFrame, top_n: int = 20) -> DataFrame:
    """:func:`high_risk_details` with each product's most common return reason (NULL
    reasons as 'Not recorded', ties to the smallest text; 'No returns yet' if none)."""
    return _details(scored, top_n).select(*DETAIL_COLUMNS, "top_reason", "rank", "mean_risk")


# Relative tiers: High from the 0.75 quantile of the ranked scores, Medium from the 0.40.
TIER_QUANTILES = (0.40, 0.75)


def with_tiers(details: DataFrame) -> DataFrame:
    """Add ``tier`` to ranked products: 'High' from the 0.75 and 'Medium' from the 0.40
    linear-interpolation quantile of their own rounded scores, else 'Low'."""
    details = details.cache()
    cuts = details.agg(F.percentile("avg_risk_score", F.array(*[F.lit(q) for q in TIER_QUANTILES])).alias("q"))
    q40, q75 = cuts.first()["q"] or [None, None]
    tier = (
        F.when(F.col("avg_risk_score") >= F.lit(q75), "High")
        .when(F.col("avg_risk_score") >= F.lit(q40), "Medium")
        .otherwise("Low")
    )
    return details.withColumn("tier", tier)


def risk_tiers(scored: DataFrame, top_n: int = 20) -> DataFrame:
    """Relative tier of each of the ``top_n`` riskiest products."""
    return with_tiers(_details(scored, top_n, with_reasons=False)).select("product_id", "avg_risk_score", "tier", "rank")


def ranked_products(scored: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` riskiest products with details, top reason and tier, from one pass."""
    return with_tiers(_details(scored, top_n)).select("rank", *DETAIL_COLUMNS, "top_reason", "tier")


def risk_bands(scored: DataFrame) -> DataFrame:
    return scored.select("id", "risk_score", risk_band(F.col("risk_score")).alias("band"))


def predicted_returns(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    return scored.select("id", "risk_score", predicted_flag(F.col("risk_score"), threshold).alias("predicted_return"))


def product_risk_brief(scored: DataFrame, top_n: int = 20) -> DataFrame:
    """Facts for explaining each high-risk product: attributes, prices, rating, top reason,
    and its risk % beside the whole table's return % (1 decimal each)."""
    returned_pct = rounded_quotient(F.count_if(F.col("is_returned") == 1) * 100, F.count(F.lit(1)), 1)
    store_pct = scored.agg(F.coalesce(returned_pct, F.lit(0.0))).scalar()
    ranked = risk_with_top_reason(scored, top_n)
    return ranked.select(
        "product_id", "category", "brand", "season", "avg_price", "avg_markdown", "avg_rating", "top_reason",
        round_half_even(F.col("mean_risk") * 100, 1).alias("risk_pct"),
        store_pct.alias("store_return_pct"),
    )


# Recommendation rules: a high overall return rate, and the riskiest product.
HIGH_RETURN_RATE = 0.4
HIGH_RATE_TITLE = "High overall return rate detected"
HIGH_RATE_TEXT = (
    "Overall return rate is high. Review top return reasons and high-risk products to target interventions."
)
TOP_PRODUCT_TITLE = "Top high-risk product identified"
TOP_PRODUCT_TEXT = (
    "Product %s has the highest average risk score. "
    "Consider checking sizing/quality info and return reasons for this item."
)


def recommendations(purchases: DataFrame, scored: DataFrame | None = None) -> DataFrame:
    """Zero to two recommendations: 'High' when the overall return rate is at least 0.4,
    then 'Medium' naming the riskiest product when scores are given and a product exists."""
    rate = purchases.agg(
        F.try_divide(F.count_if(F.col("is_returned") == 1).cast("double"), F.count(F.lit(1)).cast("double")).alias("rate")
    )
    high = rate.where(F.col("rate") >= HIGH_RETURN_RATE).select(
        F.lit(1).alias("order"),
        F.lit("High").alias("priority"),
        F.lit(HIGH_RATE_TITLE).alias("title"),
        F.lit(HIGH_RATE_TEXT).alias("description"),
    )
    parts = high
    if scored is not None:
        top = high_risk_products(scored, 1).select(
            F.lit(2).alias("order"),
            F.lit("Medium").alias("priority"),
            F.lit(TOP_PRODUCT_TITLE).alias("title"),
            F.format_string(TOP_PRODUCT_TEXT, F.col("product_id")).alias("description"),
        )
        parts = parts.unionByName(top)
    position = F.row_number().over(Window.orderBy("order"))
    return parts.select(position.cast("int").alias("position"), "priority", "title", "description")
