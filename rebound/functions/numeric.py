"""Numeric helpers: rounding, safe division and clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even (0.25 -> 0.2, 0.35 -> 0.4)."""
    return F.bround(_col(c), digits)


def safe_ratio(numerator: Column | str, denominator: Column | str, empty: float = 0.0) -> Column:
    """numerator / denominator as a double, ``empty`` when the denominator is 0 or NULL."""
    return F.coalesce(
        F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")),
        F.lit(empty),
    )


def clip(c: Column | str, low: float, high: float) -> Column:
    """Limit a value to [low, high]; NULL stays NULL."""
    x = _col(c)
    return F.when(x.isNull(), x).otherwise(F.least(F.greatest(x, F.lit(low)), F.lit(high)))


# Values enter exact means with six decimals; prices, markdowns and ratings carry fewer.
MEAN_DECIMAL = "decimal(24,6)"


def exact_mean(c: Column | str) -> Column:
    """Aggregate: mean of the non-NULL values in decimal arithmetic, NULL when there are none.

    A double sum depends on the order rows arrive in, which can move a mean that sits on a
    rounding tie (54.895) to either side.  Summing decimals is exact, so the mean rounds the
    same way on any partitioning.
    """
    x = _col(c).try_cast(MEAN_DECIMAL)
    return F.try_divide(F.sum(x), F.count(x).cast("decimal(20,0)"))


def rounded_quotient(total: Column | str, count: Column | str, digits: int) -> Column:
    """total / count rounded once, ties to even, as a double; NULL when the count is 0 or NULL.

    ``total`` is an integer or a decimal with at most six decimals.  A decimal quotient keeps only
    some digits, and rounding it again can move a value just above a tie below it; so the
    remainder decides here.
    """
    whole = "decimal(38,0)"
    numerator = (_col(total).cast("decimal(32,6)") * F.lit(10**6)).cast(whole)
    divisor = (F.nullif(_col(count), F.lit(0)).cast("decimal(20,0)") * F.lit(10 ** (6 - digits))).cast(whole)
    rest = F.pmod(numerator, divisor)
    floor = ((numerator - rest) / divisor).cast("bigint")
    up = (rest * 2 > divisor) | ((rest * 2 == divisor) & (floor % 2 != 0))
    return (floor + up.cast("int")).cast("double") / 10**digits


def rounded_mean(c: Column | str, digits: int) -> Column:
    """Aggregate: the exact mean of the non-NULL values, rounded half to even, as a double."""
    x = _col(c).try_cast(MEAN_DECIMAL)
    return rounded_quotient(F.sum(x), F.count(x), digits)
