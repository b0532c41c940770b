"""Turning a predicted return probability into flags and bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute risk bands on the probability scale: High from 0.7, Medium from 0.4.
HIGH_BAND_FROM = 0.7
MEDIUM_BAND_FROM = 0.4


def risk_band(score: Column) -> Column:
    return (
        F.when(score >= HIGH_BAND_FROM, "High").when(score >= MEDIUM_BAND_FROM, "Medium").otherwise("Low")
    )


def predicted_flag(score: Column, threshold: float = 0.5) -> Column:
    """1 when the score is at or above the threshold, else 0."""
    return F.when(score >= F.lit(threshold), 1).otherwise(0).cast("int")
