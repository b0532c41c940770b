"""Deciding many saved filters or policy scenarios per row with bit masks.

Saved filters and policy scenarios only compare a column with a few literals: equality with
listed values, or inclusive bounds on price, date and markdown.  So each column value falls
into one of a few codes: for a listed column, which listed value it equals (or none); for an
ordered column, its interval among the sorted bounds.  For every column and code, a bit mask
records which filters (or scenarios) that code satisfies.  A row's set of satisfied filters
is then the AND (for filters) or OR (for scenarios) of one mask lookup per column.

Per row this is a handful of array lookups and bitwise operations, however many filters
there are (one 62-bit word per 62 filters), and it stays inside generated code.  Rows are
then aggregated by mask, and only the distinct masks, whose number is bounded by the
literals rather than the data, are expanded into filter ids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 62
NULL_CODE = -1


@dataclass(frozen=True)
class Interval:
    """A set of column values sharing one code: a single bound, or the open gap between two."""

    lo: object | None
    hi: object | None
    point: bool = False

    def at_least(self, bound) -> bool:
        """Every value in the interval is >= bound."""
        if self.point:
            return self.lo >= bound
        return self.lo is not None and self.lo >= bound

    def at_most(self, bound) -> bool:
        """Every value in the interval is <= bound."""
        if self.point:
            return self.lo <= bound
        return self.hi is not None and self.hi <= bound


def intervals(bounds: list) -> list[Interval]:
    """Code order for sorted distinct bounds: (-inf, b0), [b0], (b0, b1), [b1], ..., (bk, +inf)."""
    out = [Interval(None, bounds[0] if bounds else None)]
    for i, b in enumerate(bounds):
        out.append(Interval(b, b, point=True))
        out.append(Interval(b, bounds[i + 1] if i + 1 < len(bounds) else None))
    return out


def interval_code(value: Column, bounds: list) -> Column:
    """0-based code of ``value`` in :func:`intervals` order; -1 for NULL.

    A balanced binary search, so its size follows the number of bounds and not their range.
    """
    if not bounds:
        return F.when(value.isNull(), F.lit(NULL_CODE)).otherwise(F.lit(0))
    top = 2 * len(bounds)

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        bound = F.lit(bounds[mid // 2])
        left = value < bound if mid % 2 == 0 else value <= bound
        return F.when(left, build(lo, mid)).otherwise(build(mid + 1, hi))

    return F.when(value.isNull(), F.lit(NULL_CODE)).otherwise(build(0, top))


@dataclass
class ColumnRule:
    """How a column is coded: by listed values or by bounds."""

    listed: set = field(default_factory=set)
    bounds: set = field(default_factory=set)


# A member's test on one column, evaluated in Python once per code: it receives the code's
# description (("value", v) or ("other", None) for listed columns, an Interval for ordered
# ones) and says whether every value with that code satisfies the member.
CodeTest = Callable[[object], bool]


class MaskBook:
    """Members (filters or scenarios) over coded columns, combined with AND or OR.

    Each member maps columns to a :data:`CodeTest`.  For AND, a member without a test on a
    column passes every code of it (NULL included); for OR, it contributes nothing for that
    column.  NULL values never satisfy a test.
    """

    def __init__(self, combine: str):
        if combine not in ("and", "or"):
            raise ValueError("combine must be 'and' or 'or'")
        self.combine = combine
        self.rules: dict[str, ColumnRule] = {}
        self.members: list[tuple[str, dict[str, CodeTest]]] = []

    def listed(self, column: str, value) -> None:
        self.rules.setdefault(column, ColumnRule()).listed.add(value)

    def bound(self, column: str, value) -> None:
        self.rules.setdefault(column, ColumnRule()).bounds.add(value)

    def add(self, member_id: str, tests: dict[str, CodeTest]) -> None:
        self.members.append((member_id, tests))

    @property
    def words(self) -> int:
        return max(1, -(-len(self.members) // WORD_BITS))

    def _codes(self, column: str) -> tuple[Column, list]:
        """The code column and, per code (NULL first), the value description tests receive."""
        rule = self.rules[column]
        if rule.bounds:
            bounds = sorted(rule.bounds)
            return interval_code(F.col(column), bounds), [None] + intervals(bounds)
        values = sorted(rule.listed)
        lookup = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))])
        code = F.coalesce(F.element_at(lookup, F.col(column)), F.lit(len(values)))
        code = F.when(F.col(column).isNull(), F.lit(NULL_CODE)).otherwise(code)
        return code, [None] + [("value", v) for v in values] + [("other", None)]

    def mask_columns(self, prefix: str) -> list[Column]:
        """One LongType column per word, ``<prefix>0``, ``<prefix>1``, ...: bit i of word w is
        set when the row satisfies member ``w * 62 + i``."""
        per_word: list[list[Column]] = [[] for _ in range(self.words)]
        for column in sorted(self.rules):
            code, descriptions = self._codes(column)
            for w in range(self.words):
                members = self.members[w * WORD_BITS : (w + 1) * WORD_BITS]
                table = []
                for desc in descriptions:
                    bits = 0
                    for i, (_, tests) in enumerate(members):
                        test = tests.get(column)
                        if test is None:
                            ok = self.combine == "and"
                        else:
                            ok = desc is not None and test(desc)
                        if ok:
                            bits |= 1 << i
                    table.append(bits)
                per_word[w].append(F.element_at(F.array(*[F.lit(b).cast("long") for b in table]), code + 2))
        out = []
        for w in range(self.words):
            members = self.members[w * WORD_BITS : (w + 1) * WORD_BITS]
            parts = per_word[w]
            if self.combine == "and":
                start = F.lit((1 << len(members)) - 1).cast("long")
                word = reduce(lambda a, b: a.bitwiseAND(b), parts, start)
            else:
                word = reduce(lambda a, b: a.bitwiseOR(b), parts, F.lit(0).cast("long"))
            out.append(word.alias(f"{prefix}{w}"))
        return out

    def member_ids(self, prefix: str) -> Column:
        """Array of the member ids whose bits are set (to explode on aggregated masks)."""
        ids = []
        for w in range(self.words):
            for i, (mid, _) in enumerate(self.members[w * WORD_BITS : (w + 1) * WORD_BITS]):
                ids.append(F.when(F.col(f"{prefix}{w}").bitwiseAND(F.lit(1 << i).cast("long")) != 0, F.lit(mid)))
        if not ids:
            return F.array().cast("array<string>")
        return F.array(*ids)


def expand_members(df: DataFrame, book: MaskBook, prefix: str, out_col: str) -> DataFrame:
    """One row per (input row, member whose bit is set); use on aggregated masks."""
    return df.select(F.explode(book.member_ids(prefix)).alias(out_col), *df.columns).where(
        F.col(out_col).isNotNull()
    )


def mask_names(book: MaskBook, prefix: str) -> list[str]:
    return [f"{prefix}{w}" for w in range(book.words)]
