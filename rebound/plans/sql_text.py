"""Fragments for the expected-result SQL statements (DuckDB dialect) kept beside the jobs."""

from __future__ import annotations


def rounded_mean_sql(expr: str, digits: int) -> str:
    """Mean of the non-NULL values of ``expr`` rounded half to even, in exact integer
    arithmetic on values kept to six decimals; NULL when there are none."""
    scaled = f"((sum(({expr})::DECIMAL(24,6)) * 1000000)::HUGEINT * {10 ** digits})"
    den = f"(count({expr})::HUGEINT * 1000000)"
    q = f"(abs({scaled}) // {den})"
    r = f"(abs({scaled}) % {den})"
    bump = f"(CASE WHEN 2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN count({expr}) = 0 THEN NULL ELSE sign({scaled}) * ({q} + {bump}) / {10 ** digits} END)"
