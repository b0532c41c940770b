"""Return-policy what-if: how the return rate would change had a policy been in force.

A policy restricts returns of rows marked down at or above a threshold, or whose category,
brand or season is on an exclusion list.  Nothing is simulated forward: each scenario is a
predicate over history, and its effect a conditional count.  Scenarios are configuration:
each purchase row is reduced to a signature (its markdown interval among the thresholds and
which listed category, brand and season it has), rows are counted per signature in one scan
with map-side partial aggregation, and every scenario is then evaluated on the few
aggregated signatures, so the per-row cost does not grow with the number of scenarios.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rebound.functions import safe_ratio
from rebound.operators.parameters import collect_parameters
from rebound.operators.signatures import MaskBook, expand_members, mask_names
from rebound.operators.statistics import returned


@dataclass(frozen=True)
class PolicyScenario:
    scenario_id: str | None
    name: str | None
    markdown_threshold: float | None
    excluded_categories: tuple[str | None, ...] | None = ()
    excluded_brands: tuple[str | None, ...] | None = ()
    excluded_seasons: tuple[str | None, ...] | None = ()

    @classmethod
    def from_row(cls, row: Row) -> "PolicyScenario":
        def as_tuple(v):
            return None if v is None else tuple(v)

        return cls(
            row["scenario_id"],
            row["name"],
            row["markdown_threshold"],
            as_tuple(row["excluded_categories"]),
            as_tuple(row["excluded_brands"]),
            as_tuple(row["excluded_seasons"]),
        )

    def is_valid(self) -> bool:
        """Needs an id, a name and a markdown threshold within 0..100."""
        t = self.markdown_threshold
        return bool(self.scenario_id) and bool(self.name) and t is not None and 0 <= t <= 100

    def restricted(self) -> Column:
        """True for rows whose return the policy would refuse; NULLs never match."""
        terms = [F.coalesce(F.col("markdown_percentage") >= F.lit(float(self.markdown_threshold)), F.lit(False))]
        for column, values in (
            ("category", self.excluded_categories),
            ("brand", self.excluded_brands),
            ("season", self.excluded_seasons),
        ):
            listed = [v for v in (values or ()) if v is not None]
            if listed:
                terms.append(F.coalesce(F.col(column).isin(*listed), F.lit(False)))
        return reduce(lambda a, b: a | b, terms)

    def _listed(self):
        for column, values in (
            ("category", self.excluded_categories),
            ("brand", self.excluded_brands),
            ("season", self.excluded_seasons),
        ):
            yield column, [v for v in (values or ()) if v is not None]

    def mask_tests(self, book: MaskBook) -> dict:
        """Register this scenario's literals in ``book`` and return its per-column tests."""
        threshold = float(self.markdown_threshold)
        book.bound("markdown_percentage", threshold)
        tests = {"markdown_percentage": lambda iv, t=threshold: iv.at_least(t)}
        for column, listed in self._listed():
            if listed:
                for v in listed:
                    book.listed(column, v)
                tests[column] = lambda d, values=frozenset(listed): d[0] == "value" and d[1] in values
        return tests


SCENARIO_MASK = "scenario_mask_"


def scenario_mask_book(scenarios: list["PolicyScenario"]) -> MaskBook:
    """Bit masks of the scenarios (OR over columns: any listed reason restricts)."""
    book = MaskBook("or")
    for s in scenarios:
        book.add(s.scenario_id, s.mask_tests(book))
    return book


def read_scenarios(scenarios: DataFrame) -> list[PolicyScenario]:
    """All scenarios of a scenario table, in id order."""
    return [PolicyScenario.from_row(r) for r in collect_parameters(scenarios, "scenario_id")]


def valid_scenarios(scenarios: DataFrame) -> list[PolicyScenario]:
    """The scenarios that can be evaluated; invalid ones are dropped."""
    return [s for s in read_scenarios(scenarios) if s.is_valid()]


def policy_flag(purchases: DataFrame, scenario: PolicyScenario) -> DataFrame:
    """(id, restricted) for every purchase row."""
    return purchases.select("id", scenario.restricted().cast("int").alias("restricted"))


def _impact_columns(n: Column, returns: Column, affected: Column) -> list[Column]:
    baseline = safe_ratio(returns, n)
    simulated = safe_ratio(returns - affected, n)
    return [
        baseline.alias("baseline_return_rate"),
        simulated.alias("simulated_return_rate"),
        (simulated - baseline).alias("delta_return_rate"),
        affected.cast("bigint").alias("affected_return_count"),
    ]


def affected_by_scenario(grouped: DataFrame, scenarios: list[PolicyScenario], book: MaskBook, keys: list[str]) -> DataFrame:
    """From rows aggregated by (keys, scenario mask) with counts ``n`` and returns ``r``: per
    key and scenario, rows n, returns, and the returned rows the scenario restricts."""
    hits = F.filter(book.member_ids(SCENARIO_MASK), lambda i: i.isNotNull())
    whole = F.struct(F.lit(True).alias("whole"), F.lit(None).cast("string").alias("scenario_id"))
    marked = F.transform(hits, lambda i: F.struct(F.lit(False).alias("whole"), i.alias("scenario_id")))
    counted = (
        grouped.select(*keys, "n", "r", F.explode(F.concat(F.array(whole), marked)).alias("of"))
        .groupBy(*keys, "of")
        .agg(F.sum("n").alias("n"), F.sum("r").alias("r"))
    )
    is_whole, restricted = F.col("of.whole"), F.struct("of.scenario_id", "r")
    per_key = counted.groupBy(*keys).agg(
        F.max(F.when(is_whole, F.col("n"))).alias("n"),
        F.max(F.when(is_whole, F.col("r"))).alias("returns"),
        F.map_from_entries(F.collect_list(F.when(~is_whole, restricted))).alias("affected"),  # one entry per scenario
    )
    ids = F.array(*[F.lit(s.scenario_id) for s in scenarios]) if scenarios else F.array().cast("array<string>")
    return per_key.select(*keys, "n", "returns", "affected", F.explode(ids).alias("scenario_id")).withColumn(
        "affected", F.coalesce(F.element_at("affected", F.col("scenario_id")), F.lit(0))
    )


def scenario_counts(rows: DataFrame, scenarios: list[PolicyScenario], keys: list[str]) -> DataFrame:
    """Per group of ``keys`` and scenario: rows, returns and affected returns, from one scan
    aggregated by scenario mask."""
    book = scenario_mask_book(scenarios)
    masks = mask_names(book, SCENARIO_MASK)
    grouped = (
        rows.select(*keys, *book.mask_columns(SCENARIO_MASK), "is_returned")
        .groupBy(*keys, *masks)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(returned()).alias("r"))
    )
    return affected_by_scenario(grouped, scenarios, book, keys)


def policy_summary(scenario_id: Column, baseline: Column, simulated: Column, delta: Column, affected: Column) -> Column:
    """'Scenario ID: baseline=B, simulated=S, delta=D, affected_returns=N', rates to 3 decimals."""

    def fixed3(x: Column) -> Column:
        return F.format_string("%.3f", F.bround(x, 3) + F.lit(0.0))

    sign = F.when(delta >= 0, F.lit("+")).otherwise(F.lit(""))
    return F.concat(
        F.lit("Scenario "),
        scenario_id,
        F.lit(": baseline="), fixed3(baseline),
        F.lit(", simulated="), fixed3(simulated),
        F.lit(", delta="), sign, fixed3(delta),
        F.lit(", affected_returns="), affected.cast("string"),
    )


def policy_impact(purchases: DataFrame, scenarios: list[PolicyScenario]) -> DataFrame:
    """One row per valid scenario: baseline, simulated and delta return rate over all rows
    (the simulated rate keeps the same denominator), the affected returns and a summary."""
    counts = scenario_counts(purchases, [s for s in scenarios if s.is_valid()], [])
    impact = counts.select("scenario_id", *_impact_columns(F.col("n"), F.col("returns"), F.col("affected")))
    return impact.withColumn(
        "summary",
        policy_summary(
            F.col("scenario_id"),
            F.col("baseline_return_rate"),
            F.col("simulated_return_rate"),
            F.col("delta_return_rate"),
            F.col("affected_return_count"),
        ),
    )


def policy_impact_by_category(purchases: DataFrame, markdown_threshold: float = 50.0) -> DataFrame:
    """Per category: the effect of refusing returns at or above a markdown threshold."""
    scenario = PolicyScenario("threshold", "markdown threshold", markdown_threshold)
    rows = purchases.where(F.col("category").isNotNull())
    counts = scenario_counts(rows, [scenario], ["category"])
    return counts.select(
        "category",
        F.col("n").cast("bigint").alias("records"),
        *_impact_columns(F.col("n"), F.col("returns"), F.col("affected")),
    )


def scenario_category_grid(purchases: DataFrame, scenarios: list[PolicyScenario]) -> DataFrame:
    """Every valid scenario inside every category that has rows, from one scan."""
    rows = purchases.where(F.col("category").isNotNull())
    counts = scenario_counts(rows, [s for s in scenarios if s.is_valid()], ["category"])
    return counts.select(
        "scenario_id",
        "category",
        F.col("n").cast("bigint").alias("records"),
        *_impact_columns(F.col("n"), F.col("returns"), F.col("affected")),
    )


def policy_filter_grid(purchases: DataFrame, scenarios: list[PolicyScenario], filter_sets: DataFrame) -> DataFrame:
    """Every valid scenario under every saved filter (filters matching nothing give zeros).

    Each row gets a filter mask and a scenario mask; rows are counted per mask pair in one
    scan, the mask pairs (few) are expanded into filters, and scenarios are evaluated per
    filter on those aggregates.
    """
    from rebound.operators.filters import FILTER_MASK, filter_mask_book, saved_filters

    valid = [s for s in scenarios if s.is_valid()]
    filters = saved_filters(filter_sets)
    fbook = filter_mask_book(filters)
    sbook = scenario_mask_book(valid)
    masks = mask_names(fbook, FILTER_MASK) + mask_names(sbook, SCENARIO_MASK)
    grouped = (
        purchases.select(*fbook.mask_columns(FILTER_MASK), *sbook.mask_columns(SCENARIO_MASK), "is_returned")
        .groupBy(*masks)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(returned()).alias("r"))
    )
    per_filter = expand_members(grouped, fbook, FILTER_MASK, "filter_id")
    # Many filter masks share a filter: join their rows before scenarios are listed for each.
    per_filter = per_filter.groupBy("filter_id", *mask_names(sbook, SCENARIO_MASK)).agg(F.sum("n").alias("n"), F.sum("r").alias("r"))
    counts = affected_by_scenario(per_filter, valid, sbook, ["filter_id"])
    ids = F.array(*[F.lit(s.scenario_id) for s in valid]) if valid else F.array().cast("array<string>")
    grid = filter_sets.select(F.explode(ids).alias("scenario_id"), "filter_id")
    joined = grid.join(counts, ["scenario_id", "filter_id"], "left")
    n = F.coalesce("n", F.lit(0))
    return joined.select(
        "scenario_id",
        "filter_id",
        n.cast("bigint").alias("records"),
        *_impact_columns(n, F.coalesce("returns", F.lit(0)), F.coalesce("affected", F.lit(0))),
    )
