"""The language of texts, by a convolutional network over their bytes.

Filters of several widths slide over a window of bytes, each keeps its strongest response, and a softmax
over these gives the languages' chances.  The network is trained with numpy on a bounded sample of
labelled text.  Every text is read whole, in windows of one length; its languages' chances are the mean
over the windows, weighted by the bytes in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.llm.storage import read_table

#: Bytes in a window.
WINDOW = 256
WIDTHS, FILTERS, DIMENSIONS = (2, 3, 4, 5), 16, 8
#: Labelled documents that are learned from, at most (in expectation, shared equally by the languages),
#: and pieces taken from each.
MOST_DOCUMENTS, PIECES = 2_000, 3
EPOCHS, BATCH = 12, 64
FOLDS, HELD_OUT = 3, 1
UNKNOWN = "und"


class ByteNetwork:
    """Byte vectors, filters of several widths, and a softmax layer."""

    def __init__(self, languages: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        count, longest = len(WIDTHS) * FILTERS, max(WIDTHS)
        normal = lambda *shape: rng.standard_normal(shape).astype("f4")
        #: A filter only sees as many bytes as it is wide.
        self.seen = np.repeat([[w > i for w in WIDTHS for _ in range(FILTERS)] for i in range(longest)], DIMENSIONS, axis=0).astype("f4")
        self.layers = {
            "bytes": normal(256, DIMENSIONS) * 0.5,
            "filters": normal(longest * DIMENSIONS, count) * 0.2 * self.seen,
            "offsets": np.zeros(count, "f4"),
            "softmax": normal(count, languages) * 0.1,
            "base": np.zeros(languages, "f4"),
        }
        self.layers["bytes"][0] = 0

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the filters see at each place of each window, and how they respond."""
        vectors = self.layers["bytes"][windows]
        places = windows.shape[1] - max(WIDTHS) + 1
        seen = np.lib.stride_tricks.sliding_window_view(vectors.reshape(len(windows), -1), max(WIDTHS) * DIMENSIONS, axis=1)[:, ::DIMENSIONS]
        seen = np.ascontiguousarray(seen).reshape(len(windows) * places, -1)
        return seen, (seen @ self.layers["filters"]).reshape(len(windows), places, -1)

    def chances(self, strongest: np.ndarray) -> np.ndarray:
        """The languages' chances, given each filter's strongest response."""
        active = np.maximum(strongest + self.layers["offsets"], 0)
        scores = active @ self.layers["softmax"] + self.layers["base"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        return self.chances(self.responses(windows)[1].max(axis=1))

    def slopes(self, windows: np.ndarray, languages: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean cross-entropy; only strongest responses pass it on."""
        seen, responses = self.responses(windows)
        rows, places, count = responses.shape
        where = responses.argmax(axis=1)
        strongest = np.take_along_axis(responses, where[:, None], axis=1)[:, 0]
        wrong = self.chances(strongest)
        wrong[np.arange(rows), languages] -= 1
        wrong /= rows
        active = np.maximum(strongest + self.layers["offsets"], 0)
        back = (wrong @ self.layers["softmax"].T) * (active > 0)
        at = where + places * np.arange(rows)[:, None]
        to_filters = np.einsum("nf,nfd->df", back, seen[at]) * self.seen
        to_vectors = (back[:, :, None] * self.layers["filters"].T).reshape(rows, count, max(WIDTHS), DIMENSIONS)
        read = windows[np.arange(rows)[:, None, None], where[:, :, None] + np.arange(max(WIDTHS))]
        to_bytes = np.zeros_like(self.layers["bytes"])
        np.add.at(to_bytes, read.ravel(), to_vectors.reshape(-1, DIMENSIONS))
        to_bytes[0] = 0
        return {"bytes": to_bytes, "filters": to_filters, "offsets": back.sum(axis=0), "softmax": active.T @ wrong, "base": wrong.sum(axis=0)}

    def train(self, windows: np.ndarray, languages: np.ndarray, seed: int = 0) -> None:
        """Fit by Adam; half of the examples are cut short each time, as short texts are."""
        rng, step = np.random.default_rng(seed), 0
        means = {name: [np.zeros_like(layer), np.zeros_like(layer)] for name, layer in self.layers.items()}
        steps = EPOCHS * -(-len(windows) // BATCH)
        for _ in range(EPOCHS):
            order = rng.permutation(len(windows))
            for start in range(0, len(order), BATCH):
                chosen = order[start : start + BATCH]
                length = np.where(rng.random(len(chosen)) < 0.5, rng.integers(4, 64, len(chosen)), WINDOW)
                batch = np.where(np.arange(windows.shape[1]) < length[:, None], windows[chosen], 0)
                step += 1
                for name, slope in self.slopes(batch, languages[chosen]).items():
                    mean, scale = means[name]
                    mean += 0.1 * (slope - mean)
                    scale += 0.01 * (slope**2 - scale)
                    pace = 0.005 * (1 - step / (steps + 1))
                    self.layers[name] -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)


def as_windows(pieces: list[bytes]) -> np.ndarray:
    """Pieces of text as rows of bytes, filled up with zeros."""
    length = WINDOW + max(WIDTHS) - 1
    return np.frombuffer(b"".join(piece[:length].ljust(length, b"\0") for piece in pieces), dtype=np.uint8).reshape(-1, length)


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the fold that no language is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def fit(docs: DataFrame) -> tuple[list[str], dict[str, np.ndarray]]:
    """The languages, sorted, and the layers of a network trained on labelled documents outside the held-out fold.

    Pieces are taken from all over a document.  Without labelled text there are no languages.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id"))).select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(counts)
    if not languages:
        return [], {}
    most = MOST_DOCUMENTS / len(languages)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, most / counts[lang])])[F.col("lang")]
    chance = lambda seed: F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) / 1_000_000
    drawn = known.where(chance(0) < share)
    start = lambda i: (chance(i) * F.greatest(F.char_length("text") - WINDOW + 1, F.lit(1))).cast("int") + 1
    pieces = F.array(*[F.substring("text", start(i), F.lit(WINDOW + max(WIDTHS))) for i in range(1, PIECES + 1)])
    examples = drawn.select("lang", F.explode(F.array_distinct(pieces)).alias("piece"))

    def run(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["lang", "piece"])
        network = ByteNetwork(len(languages))
        windows = as_windows([piece.encode().lower() for piece in sample["piece"]])
        network.train(windows, np.searchsorted(languages, sample["lang"].to_numpy()))
        return pd.DataFrame({"name": list(network.layers), "layer": [layer.tobytes() for layer in network.layers.values()]})

    layers = {row["name"]: bytes(row["layer"]) for row in examples.groupBy().applyInPandas(run, "name string, layer binary").collect()}
    shapes = {name: layer.shape for name, layer in ByteNetwork(len(languages)).layers.items()}
    return languages, {name: np.frombuffer(layers[name], dtype="f4").reshape(shape) for name, shape in shapes.items()}


def chances_of(texts: pd.Series, network: ByteNetwork, languages: int) -> np.ndarray:
    """The languages' chances in each whole text."""
    found, pieces, owners = np.zeros((len(texts), languages)), [], []

    def add() -> None:
        sizes = np.array([min(len(piece), WINDOW) for piece in pieces])
        np.add.at(found, owners, network.predict(as_windows(pieces)) * sizes[:, None])
        pieces.clear()
        owners.clear()

    for i, text in enumerate(texts):
        data = text.encode().lower()
        for start in range(0, len(data), WINDOW):
            pieces.append(data[start : start + WINDOW + max(WIDTHS) - 1])
            owners.append(i)
            if len(pieces) == BATCH:
                add()
    if pieces:
        add()
    return found / np.maximum(found.sum(axis=1, keepdims=True), 1e-9)


def identify_languages(docs: DataFrame) -> DataFrame:
    """The language of every document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, its chance.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, which is null where it isn't known.  Texts that are
    null or have no letter, and all texts if no language is known, get ``und`` and a score of 0.
    """
    languages, layers = fit(docs)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        network = ByteNetwork(len(languages))
        network.layers = layers
        for texts in batches:
            chances = chances_of(texts, network, len(languages))
            best = chances.argmax(axis=1)
            yield pd.DataFrame({"lang": np.array(languages, dtype=object)[best], "score": np.minimum(chances[np.arange(len(best)), best], 1.0)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not languages:
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = rows.select("doc_id", "held_out", has_letters.alias("known"), identify(F.coalesce("text", F.lit(""))).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        F.when(F.col("known"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("known"), F.col("found.score")).otherwise(0.0).alias("score"),
    )


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of a corpus."""
    return identify_languages(read_table(spark, folder, "documents"))
