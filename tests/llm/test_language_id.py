"""Language identification: exact gradients, whole texts, and accuracy on held-out documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rebound.llm import language_id

DOCS = "doc_id long, text string, lang string, score string"


def test_slopes_match_finite_differences():
    rng = np.random.default_rng(1)
    network = language_id.ByteNetwork(3, seed=4)
    network.layers = {name: layer.astype("f8") for name, layer in network.layers.items()}
    windows, languages = rng.integers(1, 256, (5, 20)), np.array([0, 1, 2, 1, 0])
    loss = lambda: -np.log(network.predict(windows)[np.arange(5), languages]).mean()
    for name, slope in network.slopes(windows, languages).items():
        layer = network.layers[name]
        for at in np.argsort(-np.abs(slope), axis=None)[:5]:
            place, step = np.unravel_index(at, layer.shape), 1e-6
            layer[place] += step
            above = loss()
            layer[place] -= 2 * step
            below = loss()
            layer[place] += step
            assert abs((above - below) / (2 * step) - slope[place]) < 1e-5, name


def test_whole_texts_count():
    network = language_id.ByteNetwork(2, seed=2)
    long = "ab cd é" * 5000
    alone = language_id.chances_of(pd.Series([long]), network, 2)[0]
    data = long.encode()
    pieces = [data[i : i + language_id.WINDOW + 4] for i in range(0, len(data), language_id.WINDOW)]
    sizes = np.array([min(len(p), language_id.WINDOW) for p in pieces])
    expected = (network.predict(language_id.as_windows(pieces)) * sizes[:, None]).sum(axis=0) / sizes.sum()
    assert np.allclose(alone, expected, atol=1e-5)
    together = language_id.chances_of(pd.Series(["", long, "x"]), network, 2)
    assert np.allclose(together[1], alone, atol=1e-5) and not together[0].any()


def test_languages_of_held_out_documents(spark):
    rng = random.Random(11)  # three made-up languages with their own syllables, one of them rare
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ter", "ung"], "cc": ["éa", "ño", "mi", "ça"]}
    rows = []
    for i in range(900):
        lang = "cc" if i % 15 == 0 else rng.choice(["aa", "bb"])
        text = " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(rng.choice([5, 30, 200])))
        rows.append((i, text, lang, "x"))
    odd = [(1000, None, "aa", "x"), (1001, "", None, "x"), (1002, "12 - 7!", "bb", "x"), (None, "kalo mitu", None, None), (5, *rows[5][1:])]
    docs = spark.createDataFrame(rows + odd, DOCS)
    found = language_id.identify_languages(docs).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in found)
    by_id = {r["doc_id"]: r for r in found}
    assert [by_id[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3
    right = Counter((lang, by_id[i]["lang_pred"] == lang) for i, _, lang, _ in rows if by_id[i]["held_out"])
    assert right["cc", True] > 10 and sum(n for (_, ok), n in right.items() if not ok) <= 3


def test_without_known_languages(spark):
    docs = spark.createDataFrame([(1, "some words", None, "x")], DOCS)
    assert [tuple(r) for r in language_id.identify_languages(docs).collect()] == [(1, False, "und", 0.0)]
    assert language_id.identify_languages(docs.where(F.lit(False))).collect() == []
