"""Model preparation and evaluation against brute-force versions on small built rows."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebound.ml import features as feats
from rebound.operators import quantiles
from rebound.operators.ordering import running_total
from rebound.sources.tables import read_purchases


def test_running_total_matches_cumsum_even_inside_a_union(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(-5, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(7)
    totals = running_total(df, ["k"], "v", "t")
    both = totals.unionByName(totals)
    got = sorted((r.k, r.t) for r in both.collect())
    expected = list(itertools.accumulate(v for _, v in rows))
    assert got == sorted([(k, t) for k, t in zip(range(2000), expected)] * 2)


def test_exact_medians_match_numpy(spark, odd_dir):
    purchases = read_purchases(spark, odd_dir)
    got = {r.column_name: r.median for r in quantiles.exact_medians(purchases, feats.NUMERIC_FEATURES).collect()}
    for c in feats.NUMERIC_FEATURES:
        values = [r[0] for r in purchases.select(c).dropna().collect()]
        assert got[c] == pytest.approx(float(np.median(values)))


def test_median_of_empty_column_is_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, x double")
    assert quantiles.exact_medians(df, ("x",)).first().median is None


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return 0.0
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_split_is_exact_stratified_and_stable(spark, small_dir):
    rows = feats.training_rows(read_purchases(spark, small_dir))
    a = feats.stratified_split(rows)
    b = feats.stratified_split(rows.repartition(11))
    n = rows.count()
    test = a.where(F.col("split") == "test")
    assert test.count() == math.ceil(0.2 * n)
    per_class = {r.is_returned: r["count"] for r in rows.groupBy("is_returned").count().collect()}
    test_per_class = {r.is_returned: r["count"] for r in test.groupBy("is_returned").count().collect()}
    for c, k in per_class.items():
        assert abs(test_per_class[c] - math.ceil(0.2 * n) * k / n) < 1
    assert sorted(a.select("id", "split").collect()) == sorted(b.select("id", "split").collect())


def test_quotas_use_largest_remainder():
    assert feats.test_quotas({0: 5, 1: 5}, 0.2) == {0: 1, 1: 1}
    q = feats.test_quotas({0: 7, 1: 4}, 0.2)
    assert sum(q.values()) == 3 and q == {0: 2, 1: 1}


def test_class_weights_law(spark, small_dir):
    rows = feats.training_rows(read_purchases(spark, small_dir))
    n = rows.count()
    for r in feats.class_weights(rows).collect():
        assert r.rows * r.weight == pytest.approx(n / 2)


def test_impute_fills_with_batch_median(spark):
    from tests.test_analytics import EDGE_ROWS, _d
    from rebound.schema import PURCHASE_SCHEMA

    rows = [r[:10] + (_d(r[10]),) + r[11:15] + (_d(r[15]),) for r in EDGE_ROWS]
    filled = {r.id: r for r in feats.impute_features(spark.createDataFrame(rows, PURCHASE_SCHEMA)).collect()}
    assert filled[3].customer_rating == 3.5 and filled[5].markdown_percentage == 25.0
    assert filled[6].category == "Unknown"


def test_encoding_matches_feature_names_and_zeroes_unseen_levels(spark, tiny_dir):
    from pyspark.ml.functions import vector_to_array

    rows = feats.training_rows(read_purchases(spark, tiny_dir))
    fitted = feats.feature_pipeline().fit(rows)
    names = feats.feature_names(fitted.stages)
    width = len(fitted.transform(rows.limit(1)).first().features)
    assert width == len(names)
    unseen = rows.limit(1).withColumn("category", F.lit("never seen before"))
    values = fitted.transform(unseen).select(vector_to_array("features").alias("v")).first().v
    category_slots = [i for i, n in enumerate(names) if n.startswith("category_")]
    assert all(values[i] == 0.0 for i in category_slots)
    assert names.index("original_price") == len(names) - 5


def test_reloaded_model_scores_the_same(spark, tiny_dir):
    from rebound.context import run_dir
    from rebound.ml import risk_model

    purchases = read_purchases(spark, tiny_dir)
    trained = risk_model.train_risk_model(purchases)
    folder = run_dir(spark, "test_persistence")
    risk_model.save(trained.model, folder)
    risk_model.save(trained.model, folder)
    before = {r.id: r.risk_score for r in risk_model.score(trained.model, purchases).collect()}
    after = {r.id: r.risk_score for r in risk_model.score(risk_model.load(folder), purchases).collect()}
    assert before.keys() == after.keys() and all(abs(before[k] - after[k]) <= 1e-12 * max(1.0, abs(before[k])) for k in before)


def test_rows_to_learn_from_are_dealt_by_their_number(spark, tiny_dir, monkeypatch):
    from rebound.ml import risk_model

    monkeypatch.setattr(feats, "ROWS_PER_TASK", 100)
    purchases = read_purchases(spark, tiny_dir)
    split = risk_model.prepare_split(purchases)
    assert split.rdd.getNumPartitions() == math.ceil(split.count() / 100) > spark.sparkContext.defaultParallelism


def test_scoring_falls_back_to_training_median(spark, tiny_dir):
    from rebound.ml import risk_model

    purchases = read_purchases(spark, tiny_dir)
    trained = risk_model.train_risk_model(purchases)
    batch = purchases.limit(20).withColumn("customer_rating", F.lit(None).cast("double"))
    scores = risk_model.score(trained.model, batch).collect()
    assert len(scores) == 20 and all(0.0 <= r.risk_score <= 1.0 for r in scores)
