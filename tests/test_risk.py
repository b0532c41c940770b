"""Risk ranking, tiers, briefs and recommendations on hand-built scored rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rebound.operators import risk
from tests.test_analytics import edge


@pytest.fixture(scope="module")
def scored(edge):
    # Made-up scores for the eight edge rows: P1 rows 0.9/0.8/0.7, P2 0.6/0.2, P3 0.5, P4 0.1/0.3.
    scores = {1: 0.9, 2: 0.8, 3: 0.7, 4: 0.6, 5: 0.2, 6: 0.5, 7: 0.1, 8: 0.3}
    mapping = F.create_map(*[x for k, v in scores.items() for x in (F.lit(k), F.lit(v))])
    return edge.withColumn("risk_score", mapping[F.col("id")])


def test_high_risk_products_rank_by_mean(scored):
    rows = [(r["rank"], r.product_id, round(r.avg_risk_score, 4)) for r in risk.high_risk_products(scored, 3).collect()]
    assert rows == [(1, "P1", 0.8), (2, "P3", 0.5), (3, "P2", 0.4)]


def test_details_take_first_known_attributes(scored):
    d = {r.product_id: r for r in risk.high_risk_details(scored, 20).collect()}
    assert d["P3"].category is None and d["P3"].brand == "B"
    assert d["P2"].avg_markdown == 25.0 and d["P1"].avg_rating == 4.5


def test_top_reason_or_no_returns(scored):
    r = {x.product_id: x.top_reason for x in risk.risk_with_top_reason(scored, 20).collect()}
    assert r == {"P1": "Faulty", "P2": "Faulty", "P3": "Faulty", "P4": "No returns yet"}


def test_tiers_cut_at_own_quantiles(scored):
    tiers = {r.product_id: r.tier for r in risk.risk_tiers(scored, 20).collect()}
    # Sorted scores 0.2, 0.4, 0.5, 0.8: q40 sits at position 1.2 (0.42), q75 at 2.25 (0.575).
    assert tiers == {"P1": "High", "P3": "Medium", "P2": "Low", "P4": "Low"}


def test_bands_and_flags(scored):
    bands = {r.id: r.band for r in risk.risk_bands(scored).collect()}
    assert (bands[1], bands[3], bands[4], bands[5]) == ("High", "High", "Medium", "Low")
    flags = {r.id: r.predicted_return for r in risk.predicted_returns(scored, 0.5).collect()}
    assert flags[6] == 1 and flags[8] == 0


def test_recommendations_rules(scored, edge):
    rows = [(r.position, r.priority) for r in risk.recommendations(edge, scored).collect()]
    assert rows == [(1, "High"), (2, "Medium")]
    kept = edge.withColumn("is_returned", F.lit(0))
    assert [r.priority for r in risk.recommendations(kept, None).collect()] == []
    assert "P1" in risk.recommendations(edge, scored).where("priority = 'Medium'").first().description


def test_brief_compares_with_store_rate(scored):
    b = {r.product_id: r for r in risk.product_risk_brief(scored, 20).collect()}
    assert b["P1"].risk_pct == 80.0 and b["P1"].store_return_pct == 62.5


def test_ranked_products_carry_reason_and_tier(scored):
    rows = {r.product_id: (r["rank"], r.top_reason, r.tier) for r in risk.ranked_products(scored, 20).collect()}
    assert rows == {"P1": (1, "Faulty", "High"), "P3": (2, "Faulty", "Medium"),
                    "P2": (3, "Faulty", "Low"), "P4": (4, "No returns yet", "Low")}
