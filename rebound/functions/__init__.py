"""Column-level building blocks: every function here returns a Spark ``Column`` that
stays inside whole-stage code generation (no Python UDFs)."""

from rebound.functions.numeric import clip, exact_mean, round_half_even, rounded_mean, rounded_quotient, safe_ratio
from rebound.functions.parsing import (
    NULL_TOKENS,
    parse_decimal,
    parse_integer,
    parse_iso_date,
    parse_return_flag,
    parse_target_number,
    null_if_token,
)
from rebound.functions.text import normalise_reason, reason_present, feature_label
from rebound.functions.risk import risk_band, predicted_flag

__all__ = [
    "NULL_TOKENS",
    "clip",
    "exact_mean",
    "rounded_mean",
    "rounded_quotient",
    "feature_label",
    "normalise_reason",
    "null_if_token",
    "parse_decimal",
    "parse_integer",
    "parse_iso_date",
    "parse_return_flag",
    "parse_target_number",
    "predicted_flag",
    "reason_present",
    "risk_band",
    "round_half_even",
    "safe_ratio",
]
