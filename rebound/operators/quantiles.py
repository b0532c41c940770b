"""Exact and approximate medians of numeric columns.

The exact median never gathers a column into one task: values are counted per distinct
value, a distributed running count gives each distinct value its span of ranks, and the
one or two values covering the middle ranks are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.operators.ordering import running_total


def _long_values(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    )
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull() & ~F.isnan("value"))


def exact_medians(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(column_name, median): the middle value, or the mean of the two middle values for an
    even count, of each column's non-NULL values; NULL for a column without values."""
    counts = _long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    spans = running_total(counts, ["column_name", "value"], "n", "upto")
    per_column = spans.groupBy("column_name").agg(
        F.sum("n").alias("m"), F.min(F.col("upto") - F.col("n")).alias("start")
    )
    ranked = spans.join(F.broadcast(per_column), "column_name").select(
        "column_name",
        "value",
        (F.col("upto") - F.col("n") - F.col("start") + 1).alias("lo"),
        (F.col("upto") - F.col("start")).alias("hi"),
        F.floor((F.col("m") + 1) / 2).alias("k1"),
        (F.floor(F.col("m") / 2) + 1).alias("k2"),
    )
    middle = ranked.where(
        ((F.col("k1") >= F.col("lo")) & (F.col("k1") <= F.col("hi")))
        | ((F.col("k2") >= F.col("lo")) & (F.col("k2") <= F.col("hi")))
    ).groupBy("column_name").agg(
        F.max(F.when((F.col("k1") >= F.col("lo")) & (F.col("k1") <= F.col("hi")), F.col("value"))).alias("v1"),
        F.max(F.when((F.col("k2") >= F.col("lo")) & (F.col("k2") <= F.col("hi")), F.col("value"))).alias("v2"),
    )
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "pos int, column_name string")
    return (
        names.join(middle, "column_name", "left")
        .orderBy("pos")
        .select("column_name", ((F.col("v1") + F.col("v2")) / 2).alias("median"))
    )


def approx_medians(df: DataFrame, columns: tuple[str, ...], accuracy: int = 10000) -> DataFrame:
    """(column_name, median) from ``percentile_approx``: one pass, bounded memory; the rank
    error is at most 1/accuracy of the count."""
    values = _long_values(df, columns)
    agg = values.groupBy("column_name").agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "pos int, column_name string")
    return names.join(agg, "column_name", "left").orderBy("pos").select("column_name", "median")
