"""Token-ID files: a corpus as ORC, in document order.

Ids are stored as integer lists, which ORC run-length encodes and bit-packs.  Rows are sorted by
``doc_id`` over all files, so the row indexes' ranges hardly overlap and a filter on ``doc_id``
reads a few stripes; Bloom filters settle the rest.  Stripes can be read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebound.context import run_dir
from rebound.llm.storage import read_table
from rebound.llm.tokens import encode_batches, vocabulary

END_OF_DOCUMENT = 0
STRIPE_BYTES = 64 << 20
INDEX_ROWS = 1000
SCHEMA = "doc_id long, part int, part_start long, ids array<int>"


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_OF_DOCUMENT, stripe_bytes: int = STRIPE_BYTES
) -> None:
    """Tokenise every text and write its ids, closed by ``end_id``, as ORC files under ``path``.

    ``docs`` needs ``doc_id`` and ``text``; a null text is an empty one, and rows without an id
    come first.  ``part`` numbers the files in document order and ``part_start`` counts the ids
    before the document within its part.  Ids above 2**31 would be stored as negative integers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, end = TaskContext.get().partitionId(), 0, np.array([end_id], dtype="<u4")
        for rows, ids in encode_batches(batches, tokenizer_path):
            ends = np.cumsum([0, *(len(x) + 1 for x in ids)])
            closed = np.concatenate([x for document in ids for x in (document, end)]).view("<i4")
            columns = {
                "doc_id": rows["doc_id"],
                "part": pa.array(np.full(len(ids), part, dtype=np.int32)),
                "part_start": pa.array(start + ends[:-1]),
                "ids": pa.ListArray.from_arrays(ends.astype(np.int32), closed),
            }
            start += int(ends[-1])
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    (
        ordered.mapInArrow(encode, SCHEMA)
        .write.option("orc.stripe.size", stripe_bytes)
        .option("orc.row.index.stride", INDEX_ROWS)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", 0.01)
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token-ID folder: ``doc_id``, ``ids``, ``part`` and ``part_start``."""
    return spark.read.schema(SCHEMA).orc(path)


def part_starts(rows: DataFrame) -> DataFrame:
    """``part`` and ``before``, the number of ids in all earlier parts; one row per part."""
    sizes = rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))


def describe_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold, read back from them, per document.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the end id, and
    ``ids_crc32`` is the checksum of those as little-endian unsigned 32-bit integers.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, ids = batch["ids"].offsets.to_numpy(), batch["ids"].values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield batch.drop_columns(["ids"]).append_column("ids_crc32", pa.array(sums, pa.int64()))

    rows = read_token_files(spark, path).select("doc_id", "part", "part_start", F.size("ids").cast("long").alias("n_tokens"), "ids")
    checked = rows.mapInArrow(check, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    starts = F.broadcast(part_starts(rows))  # one row per file
    start = (F.col("part_start") + F.col("before")).alias("start")
    return checked.join(starts, "part").select("doc_id", start, "n_tokens", "ids_crc32")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole corpus as token-ID files and describe them."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return describe_token_files(spark, path)
