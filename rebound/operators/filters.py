"""Dashboard filters: equality on product attributes, returned flag, price and date ranges.

A filter is the AND of its set fields.  NULL or '' sets no condition, nor does 'All' on
category, brand and season.  Equality is exact (case and padding count), bounds are
inclusive, 0 is a real bound, a NULL stored value fails any condition on its column, and a
reversed range matches nothing.

One filter (``PurchaseFilter.apply``) is a plain Catalyst predicate, so set fields are pushed
into the Parquet scan.  The saved filters of a dashboard are evaluated all at once with bit
masks (see :mod:`rebound.operators.signatures`): one scan, a few lookups per row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rebound.operators.parameters import collect_parameters
from rebound.operators.signatures import MaskBook, expand_members, mask_names
from rebound.schema import ALL_MEANS_ANY, FILTER_DIMENSIONS

CONDITION_GROUPS = ("dimensions", "returned", "price", "date")


@dataclass(frozen=True)
class PurchaseFilter:
    category: str | None = None
    brand: str | None = None
    season: str | None = None
    size: str | None = None
    color: str | None = None
    product_id: str | None = None
    is_returned: int | None = None
    min_price: float | None = None
    max_price: float | None = None
    date_from: dt.date | None = None
    date_to: dt.date | None = None

    @classmethod
    def from_row(cls, row: Row | dict) -> "PurchaseFilter":
        data = row.asDict() if isinstance(row, Row) else dict(row)
        names = {f.name for f in fields(cls)}
        return cls(**{k: v for k, v in data.items() if k in names})

    # Terms compare a column with a literal.  A NULL stored value makes the comparison NULL,
    # and NULL never satisfies WHERE or WHEN, so a NULL value fails the condition as required.
    def _dimensions_terms(self) -> list[Column]:
        return [F.col(name) == F.lit(value) for name, value in self._dimension_values()]

    def _returned_terms(self) -> list[Column]:
        if self.is_returned is None:
            return []
        return [F.col("is_returned") == F.lit(int(self.is_returned))]

    def _price_terms(self) -> list[Column]:
        price = F.col("current_price")
        terms = []
        if self.min_price is not None:
            terms.append(price >= F.lit(float(self.min_price)))
        if self.max_price is not None:
            terms.append(price <= F.lit(float(self.max_price)))
        return terms

    def _date_terms(self) -> list[Column]:
        day = F.col("purchase_date")
        terms = []
        if self.date_from is not None:
            terms.append(day >= F.lit(self.date_from))
        if self.date_to is not None:
            terms.append(day <= F.lit(self.date_to))
        return terms

    def condition(self, groups: tuple[str, ...] = CONDITION_GROUPS) -> Column:
        """The filter as one boolean column over the purchase columns."""
        terms: list[Column] = []
        for group in groups:
            terms += getattr(self, f"_{group}_terms")()
        return reduce(lambda a, b: a & b, terms, F.lit(True))

    def apply(self, purchases: DataFrame) -> DataFrame:
        return purchases.where(self.condition())

    def _dimension_values(self) -> list[tuple[str, str]]:
        return [
            (name, getattr(self, name))
            for name in FILTER_DIMENSIONS
            if getattr(self, name) not in (None, "") and not (name in ALL_MEANS_ANY and getattr(self, name) == "All")
        ]

    def mask_tests(self, book: MaskBook, groups: tuple[str, ...] = CONDITION_GROUPS) -> dict:
        """Register this filter's literals in ``book`` and return its per-column tests."""
        tests = {}
        if "dimensions" in groups:
            for name, value in self._dimension_values():
                book.listed(name, value)
                tests[name] = lambda d, v=value: d[0] == "value" and d[1] == v
        if "returned" in groups and self.is_returned is not None:
            book.listed("is_returned", int(self.is_returned))
            tests["is_returned"] = lambda d, v=int(self.is_returned): d[0] == "value" and d[1] == v
        ranges = []
        if "price" in groups:
            ranges.append(("current_price", self.min_price, self.max_price))
        if "date" in groups:
            ranges.append(("purchase_date", self.date_from, self.date_to))
        for column, low, high in ranges:
            if low is None and high is None:
                continue
            for bound in (low, high):
                if bound is not None:
                    book.bound(column, bound)
            tests[column] = lambda iv, lo=low, hi=high: (lo is None or iv.at_least(lo)) and (hi is None or iv.at_most(hi))
        return tests


def saved_filters(filter_sets: DataFrame) -> list[tuple[str, PurchaseFilter]]:
    """Read the saved filter table as (filter_id, filter) pairs, in filter_id order."""
    rows = collect_parameters(filter_sets, "filter_id")
    return [(r["filter_id"], PurchaseFilter.from_row(r)) for r in rows]


FILTER_MASK = "filter_mask_"


def filter_mask_book(filters: list[tuple[str, PurchaseFilter]], groups: tuple[str, ...] = CONDITION_GROUPS) -> MaskBook:
    """Bit masks of the saved filters (AND over columns)."""
    book = MaskBook("and")
    for fid, f in filters:
        book.add(fid, f.mask_tests(book, groups))
    return book


def scan_purchases(purchases: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """(filter_id, id) for every saved filter and every purchase row it selects.

    Each row gets its filter mask and is expanded into the ids of its set bits: one scan,
    no join and no shuffle; the per-row work is a few lookups and bit tests.
    """
    filters = saved_filters(filter_sets)
    book = filter_mask_book(filters)
    rows = purchases.select("id", *book.mask_columns(FILTER_MASK))
    return expand_members(rows, book, FILTER_MASK, "filter_id").select("filter_id", "id")


def _per_filter(
    purchases: DataFrame,
    filter_sets: DataFrame,
    groups: tuple[str, ...],
    extra_keys: list[Column],
    aggregates: list[Column],
) -> DataFrame:
    """Aggregate rows by (filter mask, extra keys), then re-aggregate per matching filter.

    ``extra_keys`` are columns aliased ``key_*``; ``aggregates`` must be re-summable (counts
    and sums), they are summed again per filter.
    """
    filters = saved_filters(filter_sets)
    book = filter_mask_book(filters, groups)
    masks = mask_names(book, FILTER_MASK)
    staged = purchases.select(*book.mask_columns(FILTER_MASK), *extra_keys, *purchases.columns)
    extra = [c for c in staged.columns if c.startswith("key_")]
    grouped = staged.groupBy(*masks, *extra).agg(*aggregates)
    measures = [c for c in grouped.columns if c not in masks and c not in extra]
    expanded = expand_members(grouped, book, FILTER_MASK, "filter_id")
    return expanded.groupBy("filter_id", *extra).agg(*[F.sum(m).alias(m) for m in measures])


def matched_row_counts(purchases: DataFrame, filter_sets: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """Rows each saved filter selects, judging only the given condition groups (0 when none)."""
    counts = _per_filter(purchases, filter_sets, groups, [], [F.count(F.lit(1)).alias("matched_rows")])
    ids = filter_sets.select("filter_id")
    return ids.join(counts, "filter_id", "left").select(
        "filter_id", F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows")
    )


MEASURES = ("markdown_percentage", "customer_rating", "current_price")


def filter_set_statistics(purchases: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Headline return statistics under every saved filter, from one scan.

    Filters matching nothing report 0 rows, a 0.0 rate and NULL means.
    """
    from rebound.operators.statistics import finish_statistics

    aggregates = [F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_returned") == 1).alias("r")]
    for m in MEASURES:
        aggregates += [F.sum(m).alias(f"s_{m}"), F.count(m).alias(f"c_{m}")]
    sums = _per_filter(purchases, filter_sets, CONDITION_GROUPS, [], aggregates)
    joined = filter_sets.select("filter_id").join(sums, "filter_id", "left")
    filled = joined.select(
        "filter_id",
        F.coalesce("n", F.lit(0)).alias("total_records"),
        F.coalesce("r", F.lit(0)).alias("returned_records"),
        *[F.try_divide(F.col(f"s_{m}"), F.col(f"c_{m}").cast("double")).alias(f"avg_{m}") for m in MEASURES],
    )
    return finish_statistics(filled, "filter_id")


def filter_set_trends(purchases: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Monthly return-rate trend under every saved filter, from one scan."""
    from rebound.operators.statistics import period_label

    dated = purchases.where(F.col("purchase_date").isNotNull())
    sums = _per_filter(
        dated,
        filter_sets,
        CONDITION_GROUPS,
        [period_label(F.col("purchase_date"), "monthly").alias("key_bucket")],
        [F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_returned") == 1).alias("r")],
    )
    return sums.select(
        "filter_id",
        F.col("key_bucket").alias("bucket"),
        (F.col("r") / F.col("n").cast("double")).alias("return_rate"),
        F.col("n").cast("bigint").alias("records"),
    ).orderBy("filter_id", "bucket")
