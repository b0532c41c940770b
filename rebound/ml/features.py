"""Preparing purchase rows for return-risk models.

Training rows drop a NULL label, clip the label to 0..1, then drop rows with any NULL
model input.  The 80/20 split is exact and stratified: rows are ordered within each class
by a seeded hash of their id, so the same rows and seed always give the same split however
the data are partitioned.  Features are one column per categorical level (sorted, none
dropped; an unseen level is all zeros) followed by the five numerics.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebound.functions import clip
from rebound.operators.quantiles import exact_medians
from rebound.schema import CATEGORICAL_FEATURES, LABEL, MODEL_INPUTS, NUMERIC_FEATURES

# Split buckets: the top bits of the row hash.  Only the one bucket per class where the
# test quota runs out is ranked row by row.
SPLIT_BUCKET_BITS = 20
# The most rows that one task of a model fit passes over.
ROWS_PER_TASK = 500_000


def training_rows(purchases: DataFrame) -> DataFrame:
    """id, the ten model inputs and the clipped 0/1 label of rows usable for training."""
    return (
        purchases.where(F.col(LABEL).isNotNull())
        .select("id", *MODEL_INPUTS, clip(F.col(LABEL), 0, 1).cast("int").alias(LABEL))
        .dropna(subset=list(MODEL_INPUTS))
    )


def spread(rows: DataFrame) -> DataFrame:
    """The rows dealt over all task slots, and over more partitions the more rows there are.

    Model fitting passes over its rows again and again, so no slot should idle and no task hold a large share.
    """
    partitions = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))
    return rows.repartition(partitions)


def require_rows(df: DataFrame) -> DataFrame:
    if df.isEmpty():
        raise ValueError("no purchase rows are usable for training")
    return df


def test_quotas(class_counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Test rows per class: ceil(fraction * n) in total, shared by largest remainder."""
    n = sum(class_counts.values())
    total = math.ceil(test_fraction * n - 1e-9)
    shares = {c: total * k / n for c, k in class_counts.items()}
    quotas = {c: math.floor(s) for c, s in shares.items()}
    left = total - sum(quotas.values())
    for c in sorted(shares, key=lambda c: (-(shares[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(rows: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """``rows`` plus ``split`` ('train' or 'test'), exact in size and class balance.

    Each row gets h = xxhash64(seed, id); the test set of a class is its ``quota`` rows of
    smallest (h, id).  Rows are bucketed by the top bits of h and counted per (class,
    bucket) in one pass; a running count over that table (at most 2^20 rows per class)
    finds the bucket where each quota runs out, and a bounded top-k inside that bucket
    gives the last (h, id) taken.  A final map-only pass compares every row with its
    class's cutoff, held in a two-row broadcast table.
    """
    from rebound.context import ensure_checkpoint_dir

    ensure_checkpoint_dir(rows.sparkSession)
    # Buckets follow the signed hash order: shift the top bits down and move them to 0..2^k-1.
    hashed = rows.withColumn("__h", F.xxhash64(F.lit(seed), F.col("id"))).withColumn(
        "__bucket", F.shiftright(F.col("__h"), 64 - SPLIT_BUCKET_BITS) + F.lit(1 << (SPLIT_BUCKET_BITS - 1))
    )
    buckets = hashed.groupBy(LABEL, "__bucket").agg(F.count(F.lit(1)).alias("__n")).checkpoint(eager=True)
    class_counts = {r[LABEL]: r["n"] for r in buckets.groupBy(LABEL).agg(F.sum("__n").alias("n")).collect()}
    if not class_counts:
        return rows.withColumn("split", F.lit("train"))
    quotas = test_quotas(class_counts, test_fraction)
    quota_col = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    upto = Window.partitionBy(LABEL).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = buckets.withColumn("__upto", F.sum("__n").over(upto)).withColumn("__quota", quota_col[F.col(LABEL)])
    edges = (
        marked.where((F.col("__upto") >= F.col("__quota")) & (F.col("__quota") > 0))
        .groupBy(LABEL)
        .agg(F.min_by(F.struct("__bucket", (F.col("__quota") - F.col("__upto") + F.col("__n")).alias("take")), "__bucket").alias("e"))
        .collect()
    )
    cutoffs = []
    for e in edges:
        label, bucket, take = e[LABEL], e["e"]["__bucket"], e["e"]["take"]
        last = (
            hashed.where((F.col(LABEL) == label) & (F.col("__bucket") == bucket))
            .select("__h", "id")
            .orderBy("__h", "id")
            .limit(int(take))
            .agg(F.max(F.struct("__h", "id")).alias("m"))
            .first()["m"]
        )
        cutoffs.append((label, last["__h"], last["id"]))
    spark = rows.sparkSession
    cut = spark.createDataFrame(cutoffs, f"{LABEL} int, __cut_h long, __cut_id long")
    tagged = hashed.join(F.broadcast(cut), LABEL, "left")
    in_test = F.col("__cut_h").isNotNull() & (
        (F.col("__h") < F.col("__cut_h")) | ((F.col("__h") == F.col("__cut_h")) & (F.col("id") <= F.col("__cut_id")))
    )
    return tagged.withColumn("split", F.when(in_test, "test").otherwise("train")).drop(
        "__h", "__bucket", "__cut_h", "__cut_id"
    )


def class_weights(rows: DataFrame) -> DataFrame:
    """(is_returned, rows, weight) with balanced weights n / (2 * rows)."""
    counts = rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(LABEL, "rows", (total / (F.lit(2.0) * F.col("rows"))).alias("weight"))


def with_class_weights(rows: DataFrame, weight_col: str = "class_weight") -> DataFrame:
    """Attach balanced weights; the weight table has one row per class."""
    weights = class_weights(rows).select(LABEL, F.col("weight").alias(weight_col))
    return rows.join(F.broadcast(weights), LABEL)


def numeric_moments(rows: DataFrame, columns: tuple[str, ...] = NUMERIC_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each numeric column (scale 1 when the deviation is 0)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    row = rows.agg(*aggs).first()
    out = {}
    for c in columns:
        sd = row[f"{c}__sd"]
        out[c] = (row[f"{c}__mean"] or 0.0, sd if sd else 1.0)
    return out


def standardise(rows: DataFrame, moments: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each numeric column by its z-score under the given moments."""
    out = rows
    for c, (mean, sd) in moments.items():
        out = out.withColumn(c, (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd))
    return out


def feature_pipeline(features_col: str = "features") -> Pipeline:
    """Index each categorical (sorted levels, unseen kept apart), one-hot encode with the
    unseen slot dropped, and assemble with the numerics."""
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL_FEATURES),
        outputCols=[f"{c}__idx" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    # The indexer maps unseen levels to one extra index after the fitted ones; dropping the
    # encoder's last slot makes exactly that index all zeros.
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}__vec" for c in CATEGORICAL_FEATURES],
        dropLast=True,
    )
    # Scoring fills missing numerics with the batch's own medians first; a column with no
    # values at all in the batch falls back to the training median kept in this stage.
    fallback = Imputer(
        inputCols=list(NUMERIC_FEATURES),
        outputCols=[f"{c}__filled" for c in NUMERIC_FEATURES],
        strategy="median",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}__vec" for c in CATEGORICAL_FEATURES] + [f"{c}__filled" for c in NUMERIC_FEATURES],
        outputCol=features_col,
        handleInvalid="keep",
    )
    return Pipeline(stages=[indexer, encoder, fallback, assembler])


def feature_names(fitted_stages) -> list[str]:
    """'<column>_<level>' for each fitted level, then the numerics, in vector order."""
    from pyspark.ml.feature import StringIndexerModel

    names = []
    for indexer in (s for s in fitted_stages if isinstance(s, StringIndexerModel)):
        if indexer.isSet("inputCols"):
            pairs = zip(indexer.getInputCols(), indexer.labelsArray)
        else:
            pairs = [(indexer.getInputCol(), indexer.labels)]
        for column, levels in pairs:
            names += [f"{column}_{level}" for level in levels]
    return names + list(NUMERIC_FEATURES)


def fill_inputs(batch: DataFrame, medians: dict[str, float], *carried: Column | str) -> DataFrame:
    """Fill missing model inputs with 'Unknown' and the given medians; ``carried`` columns stay as they are."""
    filled = [F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in CATEGORICAL_FEATURES]
    filled += [
        F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c)).cast("double")).alias(c) for c in NUMERIC_FEATURES
    ]
    return batch.select(*carried, *filled)


def input_medians(rows: DataFrame) -> dict[str, float]:
    """The exact median of each numeric model input."""
    return {r["column_name"]: r["median"] for r in exact_medians(rows, NUMERIC_FEATURES).collect()}


def impute_features(batch: DataFrame, *carried: Column) -> DataFrame:
    """Fill missing model inputs: 'Unknown' for categoricals, the batch's exact median for
    numerics (a column without values stays NULL).  Numerics come back as doubles, and
    ``carried`` columns as they are."""
    return fill_inputs(batch, input_medians(batch), "id", *carried)
