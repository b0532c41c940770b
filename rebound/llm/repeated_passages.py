"""Passages that several documents share, found by doubling windows, and removed from all but the first.

A window is a run of consecutive words.  Only a window whose two halves both recur can recur, so
short windows are compared first and extended to twice their length where they recur.

* Half-length windows are compared at anchors: of each stretch as long as a full window, the half
  window with the smallest hash.  Equal stretches have equal anchors, so a recurring full window
  always holds one that recurs, and about one position in thirteen is compared.
* Around recurring anchors, windows of the full length are hashed and compared at every position.

Equal texts are compared once: every copy but the first repeats it from end to end.  Minima are
pre-aggregated before they are joined back, so a passage that most documents share is no burden.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm.storage import materialise, read_table

WINDOW_WORDS = 50
REMEMBERED = 500_000


class _WordHashes(dict):
    def __init__(self, seed: int = 0):
        super().__init__()
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word, self.seed)
        if len(self) < REMEMBERED:
            self[word] = value
        return value


def words_of(text: str | None) -> list[bytes]:
    """A text's words in UTF-8; ASCII white space separates them."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _text_key() -> Column:
    return F.unhex(F.md5("text"))


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that their order says nothing about the words."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def half_hashes(words: list[bytes], hashes: _WordHashes, half: int) -> np.ndarray:
    """A 64-bit hash of every window of ``half`` words, by where it starts."""
    values = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    count = len(words) - half + 1
    total = np.zeros(max(count, 0), dtype=np.uint64)
    for i in range(half if count > 0 else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + values[i : i + count]
    return _mix(total)


def double(halves: np.ndarray, half: int) -> np.ndarray:
    """Hashes of windows of twice the length, from those of their two halves."""
    return _mix(halves[:-half] * np.uint64(0xD6E8FEB86659FD93) + halves[half:]) if len(halves) > half else halves[:0]


def anchors(halves: np.ndarray, half: int) -> np.ndarray:
    """Where the smallest half window of every full window starts."""
    if len(halves) <= half:
        return np.empty(0, dtype=np.int64)
    found = [
        np.unique(np.arange(s, s + len(view)) + view.argmin(axis=1))
        for s in range(0, len(halves) - half, 1 << 16)
        for view in [np.lib.stride_tricks.sliding_window_view(halves[s : s + (1 << 16) + half], half + 1)]
    ]
    return np.unique(np.concatenate(found))


def _profiles(docs: DataFrame, half: int) -> DataFrame:
    """For every row its words' count and digest, and its anchors with their hashes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                words = words_of(text)
                halves = half_hashes(words, hashes, half)
                at = anchors(halves, half)
                rows.append((len(words), hashlib.sha256(b" ".join(words)).hexdigest(), at.astype(np.int32), halves[at].view(np.int64)))
            found = pd.DataFrame(rows, columns=["n_words", "sha256", "places", "hashes"], index=batch.index)
            yield pd.concat([batch.astype({"doc_id": "Int64"}), found], axis=1)

    rows = docs.select("doc_id", _text_key().alias("text_key"), "text")
    schema = "doc_id long, text_key binary, n_words long, sha256 string, places array<int>, hashes array<long>"
    return materialise(rows.mapInPandas(run, schema), "passage-profiles")


def _recurring(windows: DataFrame, *hashes: str) -> DataFrame:
    """The ``hashes`` of windows in several documents, and the smallest id among those.

    Stored, so that a join with it can split the rows of a passage that most documents share.
    """
    ids = windows.groupBy(*hashes).agg(F.min("first").alias("first_with"), F.max("first").alias("last_with"))
    return materialise(ids.where("first_with < last_with").select(*hashes, "first_with"), "passage-hashes")


def _full_windows(candidates: DataFrame, half: int) -> DataFrame:
    """``text_key``, ``first`` and ``place`` of the full windows around recurring anchors, and their hashes.

    ``hash`` and ``check`` have 64 bits each and start from other hashes of the words.  Words are removed
    where both agree, so that trillions of windows give no false match.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, others = _WordHashes(), _WordHashes(seed=1)
        for batch in batches:
            for key, first, text, places in zip(batch["text_key"], batch["first"], batch["text"], batch["places"]):
                words = words_of(text)
                full, check = (double(half_hashes(words, known, half), half) for known in (hashes, others))
                near = np.zeros(len(full) + half + 1, dtype=np.int64)
                np.add.at(near, np.maximum(np.asarray(places) - half, 0), 1)
                np.add.at(near, np.minimum(np.asarray(places) + 1, len(full)), -1)
                at = np.flatnonzero(np.cumsum(near)[: len(full)])
                found = {"hash": full[at].view(np.int64), "check": check[at].view(np.int64), "place": at.astype(np.int32)}
                yield pd.DataFrame({"text_key": key, "first": first, **found})

    return candidates.select("text_key", "first", "text", "places").mapInPandas(run, "text_key binary, first long, hash long, check long, place int")


def _cut(candidates: DataFrame, repeated: DataFrame, window: int) -> DataFrame:
    """``text_key``, ``removed`` and ``kept_sha256`` of the texts that lose words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, places in zip(batch["text_key"], batch["text"], batch["places"]):
                words = words_of(text)
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, np.asarray(places), 1)
                np.add.at(edges, np.asarray(places) + window, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                rows.append((key, len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pd.DataFrame(rows, columns=["text_key", "removed", "kept_sha256"])

    joined = candidates.select("text_key", "text").join(repeated, "text_key")
    return joined.select("text_key", "text", "places").mapInPandas(run, "text_key binary, removed long, kept_sha256 string")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` and ``text``; ``window`` is even.  Windows are judged on the input, not
    on what is left.  Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_sha256``, the digest of the kept words joined by one space.  A null text has no words.
    Rows without an id lose nothing and take nothing; rows that share an id don't affect each other.
    """
    half = window // 2
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    profiles = _profiles(docs, half)
    firsts = profiles.where("doc_id is not null").groupBy("text_key").agg(F.min("doc_id").alias("first"))
    firsts = materialise(firsts, "passage-firsts")  # so that a join can split the copies of one text
    known = profiles.join(firsts, "text_key", "left")

    unique = known.where("doc_id = first").select("text_key", "first", F.explode(F.arrays_zip("hashes", "places")).alias("a"))
    halves = unique.select("text_key", "first", F.col("a.hashes").alias("hash"), F.col("a.places").alias("place"))
    near = halves.join(_recurring(halves, "hash"), "hash").groupBy("text_key", "first").agg(F.collect_set("place").alias("places"))
    texts = docs.where("doc_id is not null").withColumn("text_key", _text_key()).withColumnRenamed("doc_id", "first")
    candidates = texts.join(near, ["text_key", "first"]).dropDuplicates(["text_key", "first"])
    candidates = materialise(candidates, "passage-candidates")

    full = materialise(_full_windows(candidates, half), "passage-windows")
    repeated = full.join(_recurring(full, "hash", "check"), ["hash", "check"]).where("first_with < first")
    repeated = repeated.groupBy("text_key").agg(F.collect_set("place").alias("places"))
    cut = _cut(candidates, repeated, window)

    is_copy = (F.col("doc_id") > F.col("first")) & (F.col("n_words") >= window)
    original = F.col("doc_id") == F.col("first")
    return known.drop("places", "hashes").join(cut, "text_key", "left").select(
        "doc_id",
        "n_words",
        F.when(is_copy, F.col("n_words")).when(original, F.coalesce("removed", F.lit(0))).otherwise(0).cast("long").alias("n_removed"),
        F.when(is_copy, F.sha2(F.lit(""), 256)).when(original, F.coalesce("kept_sha256", "sha256")).otherwise(F.col("sha256")).alias("kept_sha256"),
    )


def corpus_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from the whole corpus."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
