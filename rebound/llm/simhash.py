"""Near-duplicate documents by SimHash, found with ball hashing.

Two fingerprints at most ``radius`` bits apart have a midpoint at most half the radius from each.
So every distinct fingerprint emits all variants within half the radius, and only fingerprints
that share a variant are compared.  A variant has a fixed number of fingerprints around it, so no
group grows with the corpus, however many copies a document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebound.llm.components import components
from rebound.llm.storage import materialise, read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z is lower-cased and words are separated by ASCII white space.  A bit is set if it is set in
    over half of the shingles' hashes.  A text of fewer words is one shingle; one without any,
    null included, gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64 bits) and ``text_key`` (the text's digest) for every row."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.pop("text")], dtype=np.int64)
            yield batch.assign(fingerprint=prints)[["doc_id", "fingerprint", "text_key"]]

    rows = docs.select(F.col("doc_id").cast("long"), "text", text_key(F.col("text")).alias("text_key"))
    return rows.mapInPandas(compute, "doc_id long, fingerprint long, text_key string")


def text_key(text):
    """A digest that equal texts share; null has its own."""
    return F.coalesce(F.md5(text), F.lit("null"))


def ball(radius: int) -> list[int]:
    """Every 64-bit mask of at most ``radius`` set bits, as signed integers."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``left``, ``right`` that connect all distinct ``fingerprint`` values within the distance.

    For an even distance, all fingerprints around one variant are within the distance of each
    other, and linking each to the one before it in order connects exactly those that the full
    pair list would.  An odd distance needs every pair around a variant; those are few, since a
    variant has a bounded ball.  Every link is checked by its true distance.
    """
    half = (max_distance + 1) // 2
    masks = F.array(*[F.lit(m).cast("long") for m in ball(half)])
    variants = prints.select("fingerprint").distinct().select("fingerprint", F.explode(masks).alias("mask"))
    variants = variants.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    if max_distance % 2 == 0:
        before = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
        pairs = variants.select(before.alias("left"), F.col("fingerprint").alias("right")).where("left is not null")
    else:
        other = variants.select("variant", F.col("fingerprint").alias("left"))
        pairs = other.join(variants.withColumnRenamed("fingerprint", "right"), "variant").where("left < right")
    distance = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    return pairs.where(distance <= max_distance).select("left", "right").distinct()


def grouped(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``text_key`` and ``root``, one value per group of near-duplicates."""
    prints = materialise(with_fingerprints(docs, shingle_words), "fingerprints")
    found = components(links(prints, max_distance), "left", "right")
    found = found.select(F.col("node").alias("fingerprint"), "root")
    return prints.join(found, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row, repeated rows included:
    ``doc_id``, ``fingerprint`` as 16 hex digits and ``component_id``, the smallest ``doc_id``
    reachable over links (null if no document of the group has an id).
    """
    rows = grouped(docs, shingle_words, max_distance)
    first = materialise(rows.groupBy("root").agg(F.min("doc_id").alias("component_id")), "near-duplicate-groups")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return rows.join(first, "root").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The one with the smallest ``doc_id`` stays, ids before nulls; of rows that repeat both id and
    text, one stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    kept = grouped(docs, shingle_words, max_distance).groupBy("root").agg(F.min(order).alias("kept"))
    kept = kept.select(F.xxhash64("kept.doc_id", "kept.text_key").alias("_row_key"), F.col("kept.text_key").alias("_text_key"))
    keyed = docs.withColumn("_text_key", text_key(F.col("text")))
    keyed = keyed.withColumn("_row_key", F.xxhash64(F.col("doc_id").cast("long"), "_text_key"))
    unique = keyed.dropDuplicates(["_row_key", "_text_key"])
    return unique.join(kept, ["_row_key", "_text_key"], "left_semi").select(*docs.columns)


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus."""
    return near_duplicates(read_table(spark, folder, "documents"))
