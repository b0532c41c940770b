"""Raw-text parsers against plain-Python rules on generated messy strings."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rebound.functions import (
    NULL_TOKENS,
    null_if_token,
    parse_decimal,
    parse_integer,
    parse_iso_date,
    parse_return_flag,
)

PIECES = ["1", "0", "12", "2025", "-", "+", ".", "e", "E", " ", "\t", "02", "30", "13", "abc", "$", ",", "/",
          "true", "YES", "nan", "N/A", "1.0", "2024-02-29", "2025-02-29", "2025-12-31"]
texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=6).map("".join), min_size=50, max_size=200)

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
WS = " \t\n\x0b\f\r\x85                 　"


def expected(text: str):
    stripped = text.strip(WS)
    dec = float(stripped) if DECIMAL.fullmatch(stripped) else None
    integer = int(stripped) if INTEGER.fullmatch(stripped) and -(2**31) <= int(stripped) < 2**31 else None
    day = None
    spaced = text.strip(" ")
    if ISO.fullmatch(spaced):
        try:
            day = dt.date.fromisoformat(spaced)
        except ValueError:
            day = None
    flag = 1 if stripped.lower() in ("1", "true", "yes") else 0
    token = None if text in NULL_TOKENS else text
    return dec, integer, day, flag, token


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts)
def test_parsers_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    raw = F.col("raw")
    rows = df.select(
        "raw",
        parse_decimal(raw).alias("dec"),
        parse_integer(raw).alias("integer"),
        parse_iso_date(raw).alias("day"),
        parse_return_flag(raw).alias("flag"),
        null_if_token(raw).alias("token"),
    ).collect()
    for r in rows:
        assert (r.dec, r.integer, r.day, r.flag, r.token) == expected(r.raw), r.raw
