"""Toxicity scores from a classifier that needs confirmed toxic examples only.

Non-negative positive-unlabelled learning: unlabelled text is a mixture of toxic and clean text in
a known proportion, the class prior.  The risk of calling clean text toxic is therefore that over
unlabelled text less the toxic part of it, which the positive examples give.  A flexible model can
push this estimate below zero, which no true risk can be; training then steps back instead.

Features are a document's distinct words and their beginnings.  Which ones count is decided by their
frequencies in all toxic and all unlabelled text.  Only the weights are fitted on bounded samples, of
which a task gets feature numbers and no texts, so training fits one task at any corpus size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm.storage import materialise, read_table

#: Rows a classifier is trained on, at most (in expectation; rows are drawn by hash).
MAX_TOXIC = 3_000
MAX_UNLABELLED = 6_000
CLASSIFIERS = 3
FOLDS = 5
#: Size of a classifier, at most; of more features the clearest are taken.
MAX_FEATURES = 100_000
#: A feature must be in so many toxic examples, and more frequent there than chance gives by so many
#: standard deviations.
LEAST_EXAMPLES, LEAST_SURPLUS = 4, 5
PREFIXES = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")
#: Bits of the filters that keep joins small.
FILTER_BITS = 1 << 23
#: Features that a task counts before it passes them on.
COUNTED = 300_000


def features(word: str) -> list[str]:
    """A word, and its beginnings marked with an asterisk."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


def words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def feature_counts(texts: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """How many texts have each ``feature``; most of those that aren't ``among`` the given ones are left out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        passed_on = lambda: pd.DataFrame({"feature": list(counts), "texts": list(counts.values())})
        for batch in batches:
            for text in batch["text"]:
                found = words(text)
                counts.update(found)
                for n in PREFIXES:
                    counts.update({word[:n] + "*" for word in found if len(word) > n})
                if len(counts) > COUNTED:
                    yield passed_on()
                    counts.clear()
        if counts:
            yield passed_on()

    counted = texts.select("text").mapInPandas(run, "feature string, texts long")
    if among is not None:
        counted = likely_in(counted, among, "feature")
    return counted.groupBy("feature").agg(F.sum("texts").alias("texts"))


def likely_in(rows: DataFrame, known: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` has no equal in ``known``; no match is lost.

    Only a bit for each hash is sent to the tasks, so the table that is broadcast has a fixed size, and
    an exact join afterwards has few rows to move.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    place, bit = F.floor(slot / 64).alias("place"), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    bits = known.select(place, bit.alias("bit")).groupBy("place").agg(F.bit_or("bit").alias("bits"))
    found = rows.withColumn("place", place).join(F.broadcast(bits), "place")
    return found.where(F.col("bits").bitwiseAND(bit) != 0).select(*rows.columns)


def choose_features(toxic: DataFrame, unlabelled: DataFrame, toxic_texts: int, all_texts: int) -> list[str]:
    """Features clearly more frequent in toxic than in unlabelled text, the clearest first."""
    often = feature_counts(toxic).where(F.col("texts") >= LEAST_EXAMPLES).withColumnRenamed("texts", "toxic")
    often = materialise(often, "toxic-features")
    both = often.join(feature_counts(unlabelled, often), "feature", "left")
    share = (F.coalesce("texts", F.lit(0)) + 1) / (all_texts + 2)
    surplus = (F.col("toxic") / toxic_texts - share) / F.sqrt(share * (1 - share) / toxic_texts)
    clear = both.select("feature", surplus.alias("surplus")).where(F.col("surplus") >= LEAST_SURPLUS)
    return [row["feature"] for row in clear.orderBy(F.desc("surplus"), "feature").limit(MAX_FEATURES).collect()]


def numbered(texts: DataFrame, chosen: list[str]) -> DataFrame:
    """The numbers of the chosen features in each text, as ``found``, in place of the text."""
    numbers = texts.sparkSession.sparkContext.broadcast({f: i for i, f in enumerate(chosen)})  # MAX_FEATURES at most

    @F.pandas_udf("array<int>")
    def find(batch: pd.Series) -> pd.Series:
        known = numbers.value
        return pd.Series([sorted({known[f] for w in words(text) for f in features(w) if f in known}) for text in batch], dtype=object)

    return texts.withColumn("found", find("text")).drop("text")


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], size: int, prior: float, steps: int = 300) -> np.ndarray:
    """Weights of ``size`` features, then the intercept, that minimise the non-negative risk estimate."""
    weights, moment, scale = np.zeros(size + 1), 0.0, 0.0
    weights[-1] = np.log(prior / (1 - prior))
    if not toxic or not unlabelled:
        return weights
    docs = toxic + unlabelled
    rows, columns = np.repeat(np.arange(len(docs)), [len(d) for d in docs]), np.concatenate(docs).astype(np.int64)
    positive = np.arange(len(docs)) < len(toxic)
    of_toxic, of_rest = positive / len(toxic), ~positive / len(unlabelled)
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[columns], len(docs)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        loss_if_clean = np.logaddexp(0, score)
        clean_risk = (of_rest - prior * of_toxic) @ loss_if_clean
        toward_clean = (of_rest - prior * of_toxic) * chance
        slope = prior * of_toxic * (chance - 1) + toward_clean if clean_risk >= 0 else -toward_clean
        gradient = np.append(np.bincount(columns, slope[rows], size), slope.sum()) + 1e-5 * weights
        moment, scale = 0.9 * moment + 0.1 * gradient, 0.99 * scale + 0.01 * gradient**2
        weights -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return weights


def held_out(doc_id: Column, folds: int = FOLDS) -> Column:
    """Whether a document is in the fold that no label is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def _draw(rows: DataFrame, count: int, most: int, seed: int) -> DataFrame:
    """About ``most`` rows of ``count``, by a hash of their id."""
    share = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) / 1_000_000
    return rows.where(share < most / count) if count > most else rows


def fit(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Weights of features, and the intercept, learned from confirmed toxic documents and unlabelled text.

    Neither comes from the held-out fold.  The class prior is the toxic share of all labelled documents
    outside that fold.  Several classifiers see another part of the unlabelled text each; their weights
    are averaged.  Without any toxic label the score is the same for all documents.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    toxic_rows, labelled = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    prior = min(max(toxic_rows / max(labelled, 1), 0.001), 0.5)
    nothing = {}, float(np.log(prior / (1 - prior)))
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    toxic_ids = known.where("toxic = 1").select(F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    # Not a semi join: Spark would move that before the filter, and all texts with it.
    toxic = materialise(likely_in(texts, toxic_ids, "doc_id").join(toxic_ids.distinct(), "doc_id"), "toxic-texts")
    toxic_texts, all_texts = toxic.count(), texts.count()
    chosen = choose_features(toxic, texts, toxic_texts, all_texts) if toxic_texts else []
    if not chosen:
        return nothing

    parts = F.explode(F.sequence(F.lit(0), F.lit(CLASSIFIERS - 1)))
    positive = numbered(_draw(toxic, toxic_texts, MAX_TOXIC, 1), chosen).select("found", F.lit(True).alias("toxic"), parts.alias("part"))
    part = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(CLASSIFIERS)).cast("int")
    rest = numbered(_draw(texts, all_texts, MAX_UNLABELLED * CLASSIFIERS, 2), chosen).select("found", F.lit(False).alias("toxic"), part.alias("part"))
    size = len(chosen)

    def run(sample: pd.DataFrame) -> pd.DataFrame:
        weights = train(list(sample["found"][sample["toxic"]]), list(sample["found"][~sample["toxic"]]), size, prior)
        return pd.DataFrame({"weights": [weights]})

    models = positive.unionByName(rest).groupBy("part").applyInPandas(run, "weights array<double>").collect()
    weights = np.mean([model["weights"] for model in models], axis=0)
    return dict(zip(chosen, map(float, weights))), float(weights[-1])


class _WordScores(dict):
    """A word's weight over all its features."""

    def __init__(self, model: tuple[dict[str, float], float]):
        super().__init__()
        self.weights, self.intercept = model

    def __missing__(self, word: str) -> float:
        score = sum(self.weights.get(f, 0.0) for f in features(word))
        if len(self) < 500_000:
            self[word] = score
        return score

    def score(self, text: str | None) -> float:
        total = self.intercept + sum(map(self.__getitem__, words(text)))
        return 1 / (1 + float(np.exp(-np.clip(total, -30, 30))))


def scorer(spark: SparkSession, model: tuple[dict[str, float], float]):
    """A function of a text column that gives its toxicity from 0 to 1; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)  # MAX_FEATURES weights at most

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _WordScores(shared.value)
        for texts in batches:
            yield pd.Series([known.score(t) for t in texts], dtype="float64")

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.5 on).

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic``; rows with a
    null in either label column teach nothing.
    """
    score = scorer(docs.sparkSession, fit(docs, labels))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    score = scorer(docs.sparkSession, fit(docs, labels))
    return docs.where(score("text") < 0.5)


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the whole corpus."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
