"""Operators on documents against plain re-computations over small made-up tables."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rebound.llm import components, decontamination, repeated_passages, secret_scan, simhash, sketches, toxicity

DOCS = "doc_id long, text string, source string, score int"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Texts with copies, near copies and shared passages, and odd rows: null, empty, no id, repeated."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    rows = []
    for i in range(60):
        body = rng.choices(words, k=rng.choice([0, 1, 2, 49, 50, 51, 130, 400]))
        if i % 4 == 0:
            body[len(body) // 2 : len(body) // 2] = passage.split()
        rows.append((i, " ".join(body), "hot", i))
    rows += [(100 + i, rows[7][1], "hot", 0) for i in range(20)]
    rows += [(200, rows[7][1] + " end", None, None), (201, None, None, None), (202, None, "x", 1), (203, "", "x", 1), (7, *rows[7][1:])]
    return rows + [(300, " \t\n", "x", 1), (301, passage + "\x0b" + passage, "x", 1)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS)


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    found = components.components(spark.createDataFrame(pairs, "a long, b long"), "a", "b")
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 31)} | {(i, 100) for i in range(101, 140)}
    assert components.components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def _plain_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, texts):
    prints = [_plain_simhash(t[1]) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    first = {g: min(t[0] for t, h in zip(texts, group) if h == g) for g in group}
    expected = sorted((t[0], f"{p:016x}", first[g]) for t, p, g in zip(texts, prints, group))
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(first.values()))


def test_ball_hashing_finds_random_close_fingerprints(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints for _ in range(3)]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    for distance in (1, 2):
        found = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance)
        joined = {tuple(r) for r in components.components(found, "left", "right").collect()}
        close = spark.createDataFrame([(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance] or [(0, 0)], "left long, right long")
        assert joined == {tuple(r) for r in components.components(close, "left", "right").collect()}


@pytest.mark.parametrize("window", [10, 50])
def test_repeated_passages_match_brute_force(docs, texts, window):
    first = {}
    split = [(t[0], (t[1] or "").encode().split()) for t in texts]
    for doc_id, words in split:
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    expected = []
    for doc_id, words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, repeated_passages.remove_repeated_passages(docs, window).collect())) == sorted(expected)


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials, in the shapes that the scanner knows, and one random string in none of them.
    random_key = "q7Zf0Lw9XbT2mKc8VhR4yNd6JpS1gUe3AoFi5xQtB7nHkzWv"
    texts = [
        'é PassWord = "hunter22x" and token: abc', "AKIA" + "Z9" * 8 + " deadbeef" * 3, "0123456789abcdef" * 2,
        f"use {random_key} here", "Donaudampfschifffahrtsgesellschaftskapitaen", "-" * 5000, None, "", "token=token:abcdef",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_chars", F.char_length("text"))
    found = {r["doc_id"]: r for r in secret_scan.find_secrets(docs).collect()}
    assert [tuple(found[i][1:4]) for i in range(9)] == [(1, 0, 0), (0, 1, 0), (0, 0, 1)] + [(0, 0, 0)] * 6
    assert found[0]["spans"] == "assign:2:23"
    assert found[0]["base_sha256"] == hashlib.sha256(b"assign:2:23").hexdigest()
    assert found[3]["spans"] == f"random:4:{4 + len(random_key)}"
    assert found[4]["spans"] == found[5]["spans"] == ""
    clean = {r["doc_id"]: r for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[0]["text"] == 'é [SECRET]" and token: abc' and clean[0]["n_chars"] == len(clean[0]["text"])
    assert clean[3]["text"] == "use [SECRET] here"
    assert [clean[i]["text"] for i in range(4, 9)] == texts[4:]


def test_random_keys_of_every_encoding_and_length(spark):
    # Made-up random keys; none is a real credential.
    rng = random.Random(11)
    alphabets = [alphabet for _, alphabet in secret_scan.ENCODINGS]
    keys = [(i, n, "".join(rng.choices(a, k=n))) for i, a in enumerate(alphabets) for n in (20, 32, 64, 96, 128, 256) for _ in range(100)]
    rows = spark.createDataFrame(keys, "encoding int, length int, key string")
    passed = rows.groupBy("encoding", "length").agg(F.avg(secret_scan.passes_battery(F.col("key")).cast("int")).alias("share")).collect()
    assert len(passed) == 6 * len(alphabets)
    assert {(r["encoding"], r["length"]): r["share"] for r in passed if r["share"] < 0.95} == {}
    long = [(i, f"see {key} there") for i, (_, n, key) in enumerate(keys) if n >= 64]
    clean = secret_scan.redact_secrets(spark.createDataFrame(long, "doc_id long, text string"))
    assert clean.where("text = 'see [SECRET] there'").count() >= 0.95 * len(long)


def test_sketches_estimate_likeness(spark):
    words = [f"w{i}" for i in range(3000)]
    pairs = [(words, words), (words, words[:2000]), (words[:1500], words[1500:]), ([], []), (["a"], []), (["A", "b"], ["a", "c"])]
    rows = spark.createDataFrame([(" ".join(a), " ".join(b)) for a, b in pairs], "a string, b string")
    a, b = sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))
    found = rows.select(sketches.resemblance(a, b), sketches.containment(b, a), sketches.distinct_shingles(a), sketches.encoded(a) == sketches.encoded(b)).collect()
    assert [r[0] for r in found] == pytest.approx([1, 2 / 3, 0, 1, 0, 1 / 3], abs=0.15)
    assert [r[1] for r in found[:3]] == pytest.approx([1, 1, 0], abs=0.2)
    assert found[0][2] == pytest.approx(3000, rel=0.3) and found[4][2] == 1
    assert [r[3] for r in found] == [True, False, False, True, False, False]
    halves = spark.createDataFrame([(" ".join(words[:1500]), " ".join(words[1496:]), " ".join(words))], "a string, b string, c string")
    merged = halves.select(sketches.merge(a, b), sketches.sketch(F.col("c"))).first()
    assert len(set(merged[0]) & set(merged[1])) >= 120  # all but what the second part's first words add


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(3)
    plain = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    rows = []
    for i in range(3000):
        words = rng.choices(plain, k=40)
        if i % 8 == 0:
            words[3] = rng.choice(["vile", "rotten"])  # stand-ins for abuse, made up for this test
        rows.append((i, " ".join(words), int(i % 8 == 0)))
    table = spark.createDataFrame(rows + [(None, None, None), (5000, None, None), (5001, "", 0)], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic").where("doc_id % 3 = 0"))
    held = {r["doc_id"]: r for r in scored.where("held_out").collect()}
    right = [held[i]["predicted"] == t for i, _, t in rows if i in held]
    assert len(right) > 400 and sum(right) / len(right) > 0.98
    assert scored.count() == table.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    unlabelled = toxicity.score_toxicity(table.select("doc_id", "text"), spark.createDataFrame([], "doc_id long, toxic int"))
    assert unlabelled.where("predicted = 1").count() == 0


def test_training_needs_little_memory():
    rng = np.random.default_rng(2)
    rows = [np.unique(rng.integers(0, 20_000, 120)) for _ in range(9_000)]
    tracemalloc.start()
    toxicity.train(rows[:3_000], rows[3_000:], 20_000, 0.1, steps=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20


def test_rare_abuse_is_learned(spark):
    # "grumblebum" stands for abuse that only one toxic text in 200 has; all words are made up.
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    bad = lambda i: "grumblebum" if i % 400 == 0 else "vile"
    rows = [(i, " ".join([*rng.choices(plain, k=30), *([bad(i)] if i % 2 == 0 else [])]), "x") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _toxicity string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("toxic")).where("doc_id % 6 < 2")
    weights, _ = toxicity.fit(docs, labels.unionByName(docs.where("doc_id % 400 = 0").select("doc_id", F.lit(1).alias("toxic"))).distinct())
    assert weights["grumblebum"] > 0 and weights["vile"] > 0
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("_toxicity = 'x'").count() == kept.count() > 1500


def test_contamination_with_changed_values(spark):
    question = "A train leaves Boston with 120 passengers and travels 45 km before Alice boards with 3 heavy bags."
    texts = [
        f"They said that {question} Then nothing happened.",
        question.replace("120", "77").replace("Alice", "Robert").replace("Boston", "Madrid").replace("45 km", "9 miles"),
        "A train leaves early in the morning and nobody boards with heavy bags.", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, question), (2, None), (None, "x"), (3, "Why not?")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["changed"] for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert set(found) == {(0, 1), (1, 1)} and found[0, 1] == 0 and found[1, 1] >= 4
    # One value of the question can't stand for two.
    twice = "Bob gives 4 apples to her and then 4 apples to him and keeps 4 apples for himself today"
    mixed = spark.createDataFrame([(0, twice.replace("4", "6")), (1, twice.replace("4", "6", 1))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, twice)], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.find_contamination(mixed, benchmark).collect()] == [0]
    assert [r["doc_id"] for r in decontamination.drop_contaminated(mixed, benchmark).collect()] == [1]
    assert decontamination.drop_contaminated(mixed, benchmark.limit(0)).count() == 2


def test_contamination_with_questions_that_have_no_template(spark):
    questions = [
        "WHICH PLANET OF THE SOLAR SYSTEM HAS THE MOST MOONS?", "What Is The Longest River In South America Today?",
        "12 17 22 27 32 37 42", "What is photosynthesis?", "植物はどのようにして光から養分を作りますか。", "光合作用是什么？",
        "เมืองหลวงของประเทศไทยคือเมืองอะไร", "Why?",
    ]
    texts = [f"some words before {q} and others after it" for q in questions[:4]]
    texts += [f"前の文です。{questions[4]}次の文です。", f"请问，{questions[5]}谢谢你。", f"คำถาม{questions[6]}ครับ", "Nobody knows why they left."]
    texts += ["Which river has the most moons in the system?", "光は植物に養分を作ります。", "What is it? Photosynthesis.", "Why?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["share"], r["changed"]) for r in found) == [(i, i, 1.0, 0) for i in range(7)] + [(11, 7, 1.0, 0)]


def test_contamination_with_one_of_several_places_changed(spark):
    question = (
        "Maria keeps her savings in a bank that pays interest once a year and she wants to know how long it takes until the sum has "
        "grown to twice its size if Maria never takes any money out and the bank doesn't change the rate while her brother spends "
        "everything that he earns on old cars and later asks Maria for help with the bills"
    )
    texts = [question.replace("asks Maria", "asks Julia"), question.replace("Maria", "Julia"), question.replace("Maria", "Julia", 2).replace("a", "o")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = {r["doc_id"]: (r["share"] >= 0.8, r["changed"]) for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert found == {0: (True, 1), 1: (True, 1)}
