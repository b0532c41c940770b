"""What lies behind the return rate: hotspots, monthly changes, limits that meet a target, late returns.

Each analysis reads the purchase rows once and aggregates them before anything is expanded.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebound.context import ensure_checkpoint_dir
from rebound.functions import parse_target_number
from rebound.operators.ordering import running_total
from rebound.operators.parameters import collect_parameters
from rebound.operators.statistics import returned
from rebound.schema import CATEGORICAL_FEATURES


def _counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), F.count_if(returned()).alias("r")]


def _attribute_values(attributes: tuple[str, ...], *carried: str) -> Column:
    """One (attribute, value) per attribute of a row, with carried columns."""
    return F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"), *carried) for a in attributes]))


def return_hotspots(
    purchases: DataFrame, least_rows: int = 100, least_lift: tuple[int, int] = (3, 2), attributes: tuple[str, ...] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Combinations of attribute values that are returned ``least_lift`` (a fraction) times as often as average.

    Attributes left open are NULL.  A combination never has more rows than one of its values, so
    values that are too rare alone are blanked before rows are expanded into combinations.
    """
    total = purchases.agg(*_counts()).first()
    rows = purchases.groupBy(*attributes).agg(*_counts())
    values = rows.select(_attribute_values(attributes, "n")).where("value IS NOT NULL").groupBy("attribute", "value").agg(F.sum("n").alias("n"))
    ensure_checkpoint_dir(purchases.sparkSession)
    values = values.where(F.col("n") >= least_rows).drop("n").checkpoint()
    for a in attributes:
        frequent = values.where(F.col("attribute") == a).select(F.col("value").alias(a), F.lit(True).alias("frequent"))
        rows = rows.join(frequent, a, "left").withColumn(a, F.when(F.col("frequent"), F.col(a))).drop("frequent")
    rows = rows.groupBy(*attributes).agg(F.sum("n").alias("n"), F.sum("r").alias("r"))

    def combination(chosen: tuple[str, ...]) -> Column:
        present = reduce(lambda x, y: x & y, [F.col(a).isNotNull() for a in chosen])
        return F.when(present, F.struct(*[(F.col(a) if a in chosen else F.lit(None).cast("string")).alias(a) for a in attributes]))

    chosen = [combination(c) for size in range(1, len(attributes) + 1) for c in combinations(attributes, size)]
    wide = rows.select("n", "r", F.explode(F.filter(F.array(*chosen), lambda c: c.isNotNull())).alias("of"))
    counted = wide.groupBy("of").agg(F.sum("n").alias("n"), F.sum("r").alias("r")).where(F.col("n") >= least_rows)
    exact = lambda count: count.cast("decimal(18,0)")
    high = exact(F.col("r")) * exact(F.lit(total["n"])) * least_lift[1] >= exact(F.lit(total["r"])) * exact(F.col("n")) * least_lift[0]
    rate = F.col("r") / F.col("n")
    lift = rate / F.lit(total["r"] / total["n"] if total["r"] else 1.0)
    return counted.where(high & F.lit(total["r"] > 0)).select("of.*", F.col("n").alias("records"), rate.alias("return_rate"), lift.alias("lift"))


def return_rate_change(purchases: DataFrame, attributes: tuple[str, ...] = CATEGORICAL_FEATURES) -> DataFrame:
    """Each month's change in return rate, split by attribute value into mix and rate effects.

    A value's share of the month's rows times its distance from the overall rate is the mix effect;
    the change of its own rate is the rate effect.  Months whose preceding month has no purchases
    are left out.  Every count is used for its month and as the "before" of the next one.
    """
    month = F.trunc("purchase_date", "month").alias("month")
    rows = purchases.where(F.col("purchase_date").isNotNull()).groupBy(month, *attributes).agg(*_counts())
    counts = rows.select("month", _attribute_values(attributes, "n", "r")).groupBy("month", "attribute", "value")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("r").alias("r"))
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct("month", F.col("n").alias("n1"), F.col("r").alias("r1"), none.alias("n0"), none.alias("r0")),
        F.struct(F.add_months("month", 1).alias("month"), none.alias("n1"), none.alias("r1"), F.col("n").alias("n0"), F.col("r").alias("r0")),
    )
    both = counts.select("attribute", "value", F.inline(sides)).groupBy("month", "attribute", "value").agg(*[F.sum(c).alias(c) for c in ("n1", "r1", "n0", "r0")])
    within = Window.partitionBy("month", "attribute")  # one row per value
    both = both.withColumns({f"all_{c}": F.sum(c).over(within) for c in ("n1", "r1", "n0", "r0")}).where("all_n1 > 0 AND all_n0 > 0")
    share1, share0 = F.col("n1") / F.col("all_n1"), F.col("n0") / F.col("all_n0")
    own1, own0 = F.try_divide("r1", "n1"), F.try_divide("r0", "n0")
    rate1, rate0 = F.coalesce(own1, own0), F.coalesce(own0, own1)
    whole1, whole0 = F.col("all_r1") / F.col("all_n1"), F.col("all_r0") / F.col("all_n0")
    return both.select(
        F.date_format("month", "yyyy-MM").alias("month"),
        "attribute",
        "value",
        F.col("n1").alias("records"),
        (whole1 - whole0).alias("rate_change"),
        ((share1 - share0) * ((rate0 + rate1) / 2 - (whole0 + whole1) / 2)).alias("mix_effect"),
        ((rate1 - rate0) * (share0 + share1) / 2).alias("rate_effect"),
    )


def markdown_limits(purchases: DataFrame, kpi_targets: DataFrame, default: float = 25.0) -> DataFrame:
    """For each target set's return rate, the mildest markdown limit that would have met it.

    A limit refuses the returns of purchases marked down by as much or more.  Rows are counted per
    markdown; a running total from the top gives the rate under each possible limit, and each rate is
    compared with the few different targets.
    """
    wanted = F.max(F.when(F.col("kpi") == "return_rate", parse_target_number(F.col("target_text"))))
    targets = kpi_targets.groupBy("target_set_id").agg(F.coalesce(wanted, F.lit(default)).alias("target"))
    values = sorted({row["target"] for row in collect_parameters(targets, "target_set_id")})
    total = purchases.agg(*_counts()).first()
    rows, baseline = max(total["n"], 1), 100.0 * total["r"] / max(total["n"], 1)
    per_limit = purchases.where(F.col("markdown_percentage").isNotNull()).groupBy("markdown_percentage").agg(F.count_if(returned()).alias("r"))
    refused = running_total(per_limit, [F.desc("markdown_percentage")], "r", "refused").where("markdown_percentage BETWEEN 0 AND 100")
    rate = 100.0 * (F.lit(total["r"]) - F.col("refused")) / F.lit(rows)
    met = F.filter(F.array(*[F.lit(v) for v in values]).cast("array<double>"), lambda target: target >= F.col("rate"))
    reached = refused.withColumn("rate", rate).select(F.explode(met).alias("target"), F.struct("markdown_percentage", "rate").alias("limit"))
    reached = reached.groupBy("target").agg(F.max("limit").alias("limit"))
    already = F.lit(baseline) <= F.col("target")
    limit = F.when(~already, F.col("limit.markdown_percentage"))
    return targets.join(reached, "target", "left").select(
        "target_set_id",
        "target",
        F.lit(baseline).alias("baseline_pct"),
        F.when(already, "already met").when(limit.isNotNull(), "limit").otherwise("out of reach").alias("outcome"),
        limit.alias("markdown_limit"),
        F.when(limit.isNotNull(), F.col("limit.rate")).otherwise(baseline).alias("result_pct"),
    )


def return_window_compliance(purchases: DataFrame, windows: tuple[int, ...] = (14, 30, 60)) -> DataFrame:
    """Per category and return window: returns, and how many were booked later than the window allows."""
    known = purchases.where(returned() & F.col("category").isNotNull() & F.col("purchase_date").isNotNull() & F.col("return_date").isNotNull())
    days = F.datediff("return_date", "purchase_date")
    counts = known.groupBy("category").agg(F.count(F.lit(1)).alias("returns"), *[F.count_if(days > n).alias(f"late_{n}") for n in windows])
    late = F.inline(F.array(*[F.struct(F.lit(n).alias("window_days"), F.col(f"late_{n}").alias("late_returns")) for n in windows]))
    return counts.select("category", "returns", late).select(
        "category", "window_days", "returns", "late_returns", (F.col("late_returns") / F.col("returns")).alias("late_share")
    )


def net_sales_by_month(purchases: DataFrame) -> DataFrame:
    """Sales by month of purchase, refunds by month of return, and their difference, exact to the cent.

    Rows without the date concerned count under ``unknown``.
    """
    cents = F.coalesce(F.round(F.col("current_price").cast("decimal(20,6)"), 2), F.lit(0)).cast("decimal(20,2)")
    month = lambda date: F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("unknown")).alias("month")
    none = F.lit(0).cast("decimal(20,2)")
    booked = F.array(
        F.struct(month("purchase_date"), cents.alias("sales"), none.alias("refunds")),
        F.when(returned(), F.struct(month("return_date"), none.alias("sales"), cents.alias("refunds"))),
    )
    months = purchases.select(F.inline(F.filter(booked, lambda b: b.isNotNull()))).groupBy("month").agg(F.sum("sales").alias("sales"), F.sum("refunds").alias("refunds"))
    amounts = {"sales": F.col("sales"), "refunds": F.col("refunds"), "net_sales": F.col("sales") - F.col("refunds")}
    return months.select("month", *[amount.cast("double").alias(name) for name, amount in amounts.items()])
