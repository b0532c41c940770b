"""Parsing of raw delivered text into typed values.

All rules are anchored regular expressions plus ``try_`` casts, so malformed text
becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that a delivered export uses for "no value".
NULL_TOKENS: tuple[str, ...] = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
)

# Text values of the returned flag that mean "returned" (after trimming and lower-casing).
RETURNED_TOKENS: tuple[str, ...] = ("1", "true", "yes")
# Those that plainly mean "kept"; other texts count as kept too, but are suspect.
KEPT_TOKENS: tuple[str, ...] = ("0", "false", "no")

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Characters with the Unicode White_Space property.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\p{Z}]"


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (Spark's ``trim`` only drops spaces)."""
    return F.regexp_replace(c, rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def null_if_token(c: Column) -> Column:
    """NULL when the field is one of the missing-value tokens, else the text unchanged."""
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_return_flag(raw: Column) -> Column:
    """1 when the trimmed, lower-cased text is 1, true or yes; otherwise 0 (NULL included)."""
    token = F.lower(strip_white_space(raw))
    return F.when(token.isin(*RETURNED_TOKENS), F.lit(1)).otherwise(F.lit(0)).cast("int")


def _number(raw: Column, pattern: str, kind: str) -> Column:
    """A trimmed number.  Trimming costs more than the rest, so it is tried only where the text as it is gives none."""
    return F.coalesce(*[F.when(t.rlike(pattern), t.try_cast(kind)) for t in (raw, strip_white_space(raw))])


def parse_decimal(raw: Column) -> Column:
    """A trimmed decimal number, optionally with an exponent, as a double; else NULL."""
    return _number(raw, DECIMAL_PATTERN, "double")


def parse_integer(raw: Column) -> Column:
    """A trimmed optional sign and digits as an int; else (or on overflow) NULL."""
    return _number(raw, INTEGER_PATTERN, "int")


def parse_iso_date(raw: Column) -> Column:
    """A trimmed yyyy-MM-dd text naming a real calendar day; anything else is NULL."""
    t = F.trim(raw)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_target_number(raw: Column) -> Column:
    """A user-typed KPI target: a finite, non-negative number, else NULL."""
    value = parse_decimal(raw)
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(finite & (value >= 0), value)
