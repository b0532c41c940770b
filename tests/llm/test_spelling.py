"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rebound.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if a == b or len(long) - len(short) > 1:
        return False
    start = next((i for i, c in enumerate(short) if c != long[i]), len(short))
    return short[start + (len(short) == len(long)) :] == long[start + 1 :]


def _expected(uses: list[str | None]) -> set[tuple]:
    counts = {w: n for w, n in Counter(u for u in uses if u).items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in counts if _one_edit(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(word: str) -> str:
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("rare", [0, 3, 100])
def test_variants_match_all_pairs(spark, monkeypatch, rare):
    monkeypatch.setattr(spelling, "RARE", rare)
    rng = random.Random(12)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(150)] + ["aaaaa", "aaaaaa", "aaaaaaa", "ab" * 3000]
    for word in list(words):  # chains of made-up misspellings
        at = rng.randrange(len(word))
        words += [word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "a" + word[at + 1 :]]
    uses = [w for i, w in enumerate(words) for _ in range(rng.choice([1, 3, 3, 7, 20, 60]))] + [None, None, None, "", "", ""]
    rows = spark.createDataFrame([(u, "x") for u in uses], "word string, form string")
    found = [tuple(r) for r in spelling.spelling_variants(rows).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(uses)
    assert any(r[2] != r[1] for r in found if r[1])  # some forms have forms of their own


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_letter_runs(spark):
    texts = ["It's ÉTÉ-Äpfel, 3x", None, "", " 12 ", "ŁódŹ×"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(spelling.letter_runs(F.col("text"))).collect()
    assert [r[0] for r in rows] == [["it", "s", "ÉtÉ", "Äpfel", "x"], [], [], [], ["ód", "×"]]
