"""Mask-based saved-filter matching against a plain-Python evaluation of random filters."""

from __future__ import annotations

import datetime as dt
import random

from rebound.operators import filters
from rebound.schema import PURCHASE_SCHEMA

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=d) for d in (0, 1, 2, 5, 9)]
PRICES = [0.0, 5.0, 10.0, 10.5, 20.0]
TEXT = {
    "category": ["Tops", "tops", " Tops", "All"],
    "brand": ["A", "B", "All"],
    "season": ["Winter", "Summer"],
    "size": ["S", "M", ""],
    "color": ["Red", "Blue"],
    "product_id": ["P1", "P2", " P1"],
}


def _maybe(rng, values, none_share=0.2):
    return None if rng.random() < none_share else rng.choice(values)


def _rows(rng, n):
    rows = []
    for i in range(n):
        t = {c: _maybe(rng, v) for c, v in TEXT.items()}
        rows.append((i, t["product_id"], t["category"], t["brand"], t["season"], t["size"], t["color"],
                     10.0, 0.0, _maybe(rng, PRICES + [7.25, 30.0]), _maybe(rng, DAYS + [dt.date(2023, 12, 31)]),
                     1, 4.0, rng.choice([0, 1]), None, None))
    return rows


def _filters(rng, n):
    out = []
    for i in range(n):
        f = {c: _maybe(rng, v + ["", "All"], 0.6) for c, v in TEXT.items()}
        f["is_returned"] = _maybe(rng, [0, 1], 0.6)
        f["min_price"], f["max_price"] = _maybe(rng, PRICES, 0.5), _maybe(rng, PRICES, 0.5)
        f["date_from"], f["date_to"] = _maybe(rng, DAYS, 0.5), _maybe(rng, DAYS, 0.5)
        out.append((f"F{i:03d}", f))
    return out


def _matches(f, row) -> bool:
    values = dict(zip([x.name for x in PURCHASE_SCHEMA.fields], row))
    for c in TEXT:
        v = f[c]
        if v is None or v == "" or (c in ("category", "brand", "season") and v == "All"):
            continue
        if values[c] != v:
            return False
    if f["is_returned"] is not None and values["is_returned"] != f["is_returned"]:
        return False
    for col, lo, hi in (("current_price", "min_price", "max_price"), ("purchase_date", "date_from", "date_to")):
        x = values[col]
        if f[lo] is not None and (x is None or x < f[lo]):
            return False
        if f[hi] is not None and (x is None or x > f[hi]):
            return False
    return True


def test_masks_match_plain_evaluation(spark):
    rng = random.Random(11)
    rows = _rows(rng, 400)
    saved = _filters(rng, 70)
    purchases = spark.createDataFrame(rows, PURCHASE_SCHEMA).repartition(3)
    filter_rows = [dict(filter_id=fid, **f) for fid, f in saved]
    filter_sets = spark.createDataFrame(
        filter_rows,
        "filter_id string, category string, brand string, season string, size string, color string, "
        "product_id string, is_returned int, min_price double, max_price double, date_from date, date_to date",
    )
    expected_pairs = {(fid, r[0]) for fid, f in saved for r in rows if _matches(f, r)}
    got_pairs = {(r.filter_id, r.id) for r in filters.scan_purchases(purchases, filter_sets).collect()}
    assert got_pairs == expected_pairs
    counts = {r.filter_id: r.matched_rows for r in filters.matched_row_counts(purchases, filter_sets, filters.CONDITION_GROUPS).collect()}
    assert counts == {fid: sum(1 for r in rows if _matches(f, r)) for fid, f in saved}


def test_scenario_masks_match_plain_evaluation(spark):
    from rebound.operators import policy

    rng = random.Random(5)
    rows = _rows(rng, 400)
    rows = [r[:8] + (_maybe(rng, [0.0, 10.0, 25.0, 30.0, 49.5, 50.0, 80.0]),) + r[9:] for r in rows]
    scenarios = []
    for i in range(70):
        scenarios.append(policy.PolicyScenario(
            f"S{i:03d}", "s", rng.choice([0.0, 10.0, 25.0, 30.0, 50.0, 100.0]),
            _maybe(rng, [tuple(rng.sample(TEXT["category"], 2)), (None, "Tops"), ()], 0.3),
            _maybe(rng, [("A",), ("B", None), ()], 0.3),
            _maybe(rng, [("Winter",), ()], 0.3),
        ))
    purchases = spark.createDataFrame(rows, PURCHASE_SCHEMA).repartition(3)
    names = [x.name for x in PURCHASE_SCHEMA.fields]

    def restricted(s, row):
        v = dict(zip(names, row))
        if v["markdown_percentage"] is not None and v["markdown_percentage"] >= s.markdown_threshold:
            return True
        for col, listed in (("category", s.excluded_categories), ("brand", s.excluded_brands), ("season", s.excluded_seasons)):
            if v[col] is not None and v[col] in [x for x in (listed or ()) if x is not None]:
                return True
        return False

    got = {r.scenario_id: r.affected_return_count for r in policy.policy_impact(purchases, scenarios).collect()}
    want = {s.scenario_id: sum(1 for r in rows if r[13] == 1 and restricted(s, r)) for s in scenarios}
    assert got == want
    grid = {(r.scenario_id, r.category): r.affected_return_count for r in policy.scenario_category_grid(purchases, scenarios).collect()}
    for s in scenarios[:10]:
        for cat in {r[2] for r in rows if r[2] is not None}:
            assert grid[(s.scenario_id, cat)] == sum(1 for r in rows if r[2] == cat and r[13] == 1 and restricted(s, r))
