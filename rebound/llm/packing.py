"""Packing documents into training sequences by exact complements.

How well pieces fit depends on their lengths alone, and there are at most ``capacity`` different
ones.  So Spark counts the pieces of each length, the plan is made on those counts, and every piece
then looks up its place by its rank among the pieces of its length.  The plan's size is bounded by
the capacity, whatever the corpus holds.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebound.llm.storage import materialise, read_table
from rebound.llm.tokens import encode_batches, vocabulary

CAPACITY = 4096
END_OF_DOCUMENT = 1
SALTS = 64
PIECE_SCHEMA = "doc_id long, piece int, start long, length int, ids_crc32 long"
PIECE_TYPES = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int32(), "ids_crc32": pa.int64()}


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = END_OF_DOCUMENT, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise every text, close it with ``end_id`` and cut what is longer than ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``; a null text is an empty one, whose only id is the end.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4")
        for batch, encoded in encode_batches(batches, tokenizer_path):
            pieces = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids = np.concatenate([ids, end])
                for piece, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at : at + capacity]
                    pieces.append((doc_id, piece, at, len(part), zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*pieces), PIECE_TYPES.values())], list(PIECE_TYPES))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


class _Stock:
    """The pieces left of each length, with a search for combinations that fill a gap exactly.

    The lengths in stock are also the bits of one integer, and of its mirror image.  Shifted against
    each other, the two have a common bit for each pair of lengths with a given sum.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, [0] * (capacity + 1)
        self.lengths = self.mirrored = 0
        for length, count in counts.items():
            self.take(length, -count)

    def take(self, length: int, count: int = 1) -> None:
        """Take pieces of a length out, or put them back with a negative count."""
        had = self.left[length] > 0
        self.left[length] -= count
        if had != (self.left[length] > 0):
            self.lengths ^= 1 << length
            self.mirrored ^= 1 << (self.capacity - length)

    def best_fit(self, gap: int) -> int:
        """The longest piece in stock that fits, or 0."""
        return max(0, (self.lengths & ((2 << gap) - 1)).bit_length() - 1)

    def pair(self, gap: int) -> tuple[int, int] | None:
        """Two lengths that sum to ``gap``, the most even pair first."""
        half = gap // 2
        lower = self.lengths & (self.mirrored >> (self.capacity - gap)) & ((2 << half) - 1)
        if half * 2 == gap and self.left[half] == 1:
            lower &= ~(1 << half)
        low = lower.bit_length() - 1
        return (gap - low, low) if low > 0 else None

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths that sum to ``gap`` and are all in stock."""
        if self.left[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        third = self.best_fit(gap - 2) if gap > 2 else 0
        while third:
            self.take(third)
            found = self.pair(gap - third)
            self.take(third, -1)
            if found:
                return (third, *found)
            third = self.best_fit(third - 1)
        return None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences to fill with which lengths: ``(repeats, lengths)``.

    Starting with the longest piece left, its gap is filled exactly by up to three others if the
    stock allows; otherwise the longest piece that fits goes in and the search is repeated for the
    smaller gap.  A combination is used as often as its lengths last.
    """
    stock, plan = _Stock(counts, capacity), []
    while longest := stock.best_fit(capacity):
        chosen = [longest]
        stock.take(longest)
        gap = capacity - longest
        while gap:
            more = stock.complement(gap) or (stock.best_fit(gap),)
            if not more[0]:
                break
            for length in more:
                stock.take(length)
            chosen += more
            gap -= sum(more)
        uses = Counter(chosen)
        again = min(stock.left[length] // n for length, n in uses.items())
        for length, n in uses.items():
            stock.take(length, again * n)
        plan.append((1 + again, tuple(chosen)))
    return plan


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """For each place of each combination: length, the ranks that take it, first sequence, offset."""
    places, taken, sequence = [], {}, 0
    for repeats, lengths in plan:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            places.append((length, rank, rank + repeats, sequence, offset))
            taken[length] = rank + repeats
            offset += length
        sequence += repeats
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces of one length are ranked within salted groups, whose sizes give each group's first
    rank, so a length that most pieces share is ranked by many tasks.
    """
    spark = pieces.sparkSession
    keys = [c for c in pieces.columns if c != "length"]
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*keys), F.lit(SALTS)).cast("int"))
    sizes = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    sizes = sizes.toPandas().sort_values(["length", "_salt"])  # at most capacity x salts rows
    counts = sizes.groupby("length")["_n"].sum()
    places = _places(plan_sequences({int(k): int(v) for k, v in counts.items()}, capacity))
    sizes["_before"] = sizes.groupby("length")["_n"].cumsum() - sizes["_n"]
    by_length: dict[int, list] = {}
    for length, first, end, sequence, offset in places:
        by_length.setdefault(length, []).append((first, end, sequence, offset))

    rank = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*keys)) - 1
    ranked = salted.withColumn("_rank", rank.cast("long"))
    befores = {(int(a), int(b)): int(c) for a, b, c in sizes[["length", "_salt", "_before"]].itertuples(index=False)}
    shared = spark.sparkContext.broadcast((befores, {k: np.array(v, dtype=np.int64) for k, v in by_length.items()}))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, ranges = shared.value
        for batch in batches:
            at = batch.pop("_rank").to_numpy(np.int64) + [before[x] for x in zip(batch["length"], batch.pop("_salt"))]
            sequences, offsets = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for length, rows in batch.groupby("length").indices.items():
                first, _, sequence, offset = ranges[length].T
                k = np.searchsorted(first, at[rows], side="right") - 1
                sequences[rows] = sequence[k] + at[rows] - first[k]
                offsets[rows] = offset[k]
            for name in batch.columns[batch.dtypes == "float64"]:
                batch[name] = batch[name].astype("Int64")
            yield batch.assign(sequence_id=sequences, offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack every document; one row per piece."""
    pieces = materialise(token_pieces(docs, tokenizer_path, capacity=capacity), "token-pieces")
    return pack(pieces, capacity).withColumn("length", F.col("length").cast("long"))


def corpus_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole corpus."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))
