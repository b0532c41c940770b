"""Traffic-light status of the dashboard KPIs against user-typed targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.functions import parse_target_number

# KPI, default target, and whether a lower value is better.
KPI_SPECS: tuple[tuple[str, float, bool], ...] = (
    ("return_rate", 25.0, True),
    ("kept_rate", 75.0, False),
    ("avg_rating", 4.0, False),
    ("records", 10000.0, False),
)
# "At Risk" band: within 20% of the target on the wrong side.
AT_RISK_MARGIN = 0.2
NO_STATUS = "—"


def kpi_status_label(current: Column, target: Column, lower_is_better: Column) -> Column:
    """'On Target', 'At Risk' or 'Off Target'; an em dash when the target is 0 or missing."""
    lower = (
        F.when(current <= target, "On Target")
        .when(current <= target * (1 + AT_RISK_MARGIN), "At Risk")
        .otherwise("Off Target")
    )
    higher = (
        F.when(current >= target, "On Target")
        .when(current >= target * (1 - AT_RISK_MARGIN), "At Risk")
        .otherwise("Off Target")
    )
    return (
        F.when(target.isNull() | current.isNull() | (target == 0), F.lit(NO_STATUS))
        .when(lower_is_better, lower)
        .otherwise(higher)
    )


def current_kpis(summary: DataFrame, records: Column) -> DataFrame:
    """The four KPI values from a one-row ``kpi_summary`` result, one row per KPI."""
    values = {
        "return_rate": F.col("return_pct"),
        "kept_rate": F.col("kept_pct"),
        "avg_rating": F.col("avg_rating"),
        "records": records,
    }
    pairs = F.array(
        *[F.struct(F.lit(k).alias("kpi"), values[k].cast("double").alias("current_value")) for k, _, _ in KPI_SPECS]
    )
    return summary.select(F.inline(pairs))


def kpi_status(summary: DataFrame, kpi_targets: DataFrame) -> DataFrame:
    """Status of each KPI for every saved target set.

    ``summary`` is one row of ``kpi_summary`` plus a ``records`` column.  A target applies
    when its text, trimmed, is a finite non-negative number; otherwise the default does.
    Every set is expanded to the four KPIs with a generator (no join against a KPI list),
    overrides join on (set, KPI), and the one-row current values are attached by KPI name.
    """
    specs = F.array(
        *[
            F.struct(F.lit(k).alias("kpi"), F.lit(d).alias("default_target"), F.lit(lower).alias("lower_is_better"))
            for k, d, lower in KPI_SPECS
        ]
    )
    sets = kpi_targets.select("target_set_id").distinct().select("target_set_id", F.inline(specs))
    overrides = (
        kpi_targets.select("target_set_id", "kpi", parse_target_number(F.col("target_text")).alias("override"))
        .groupBy("target_set_id", "kpi")
        .agg(F.max("override").alias("override"))
    )
    current = current_kpis(summary, F.col("records"))
    target = F.coalesce("override", "default_target")
    return (
        sets.join(overrides, ["target_set_id", "kpi"], "left")
        .join(F.broadcast(current), "kpi")
        .select(
            "target_set_id",
            "kpi",
            "current_value",
            target.alias("target"),
            kpi_status_label(F.col("current_value"), target, F.col("lower_is_better")).alias("status"),
        )
    )
