"""Positions and running totals over a total order, computed without a single-task window.

``Window.orderBy(...)`` with no partitioning moves every row to one task.  Instead the rows
are range-partitioned by the order (a distributed sort), stamped with their sorted
partition number, and checkpointed, so every later pass reads the same stamped rows
whatever plan they end up in.  Each partition computes its local running sum in one vectorised
pass (``mapInPandas``, no shuffle), the per-partition totals are aggregated (one row per
partition), and each row adds the totals of the partitions before it.  The offsets table
has one row per partition, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebound.context import ensure_checkpoint_dir


def running_total(
    df: DataFrame,
    order_by: list[Column | str],
    value: Column | str,
    out_col: str = "running_total",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out_col`` = sum of ``value`` over all rows up to this one in the total order.

    The order must be total (break ties in ``order_by``) for the result to be deterministic.
    ``inclusive=False`` gives the sum over strictly earlier rows.  Integral values are
    summed as BIGINT, others as DOUBLE.
    """
    ensure_checkpoint_dir(df.sparkSession)
    value_col = F.col(value) if isinstance(value, str) else value
    probe = df.select(value_col.alias("__v")).schema["__v"].dataType
    integral = isinstance(probe, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    vtype = T.LongType() if integral else T.DoubleType()
    staged = df.withColumn("__v", value_col.cast(vtype))
    ordered = staged.orderBy(*order_by).withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)

    out_schema = T.StructType(ordered.schema.fields + [T.StructField("__local", vtype)])

    def local_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows of one sorted partition arrive together and in order; sums restart per partition.
        part, carry = None, 0
        for pdf in batches:
            values = pdf["__v"].fillna(0).to_numpy()
            parts = pdf["__part"].to_numpy()
            sums = np.empty(len(pdf), dtype="int64" if integral else "float64")
            start = 0
            while start < len(pdf):
                if parts[start] != part:
                    part, carry = parts[start], 0
                end = start
                while end < len(pdf) and parts[end] == part:
                    end += 1
                run = np.cumsum(values[start:end]) + carry
                sums[start:end] = run
                carry = run[-1]
                start = end
            pdf["__local"] = sums
            yield pdf

    local = ordered.mapInPandas(local_sums, out_schema)
    totals = ordered.groupBy("__part").agg(
        F.coalesce(F.sum("__v"), F.lit(0).cast(vtype)).alias("__part_total")
    )
    offsets = totals.select(
        "__part",
        F.coalesce(
            F.sum("__part_total").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast(vtype),
        ).alias("__offset"),
    )
    total = F.col("__offset") + F.col("__local")
    if not inclusive:
        total = total - F.coalesce(F.col("__v"), F.lit(0).cast(vtype))
    return (
        local.join(F.broadcast(offsets), "__part")
        .withColumn(out_col, total.cast(vtype))
        .drop("__part", "__local", "__offset", "__v")
    )


def row_positions(df: DataFrame, order_by: list[Column | str], out_col: str = "position") -> DataFrame:
    """1-based position of each row in the total order ``order_by``."""
    return running_total(df, order_by, F.lit(1), out_col)
