"""Purchase table to and from a SQL database over JDBC.

Connection details come from the environment (never from code or arguments):
``REBOUND_JDBC_URL``, ``REBOUND_JDBC_USER``, ``REBOUND_JDBC_PASSWORD`` and optionally
``REBOUND_JDBC_DRIVER``.  Reads are split into ``partitions`` parallel ranges of ``id``,
whose bounds come from one MIN/MAX query, so every executor reads its own slice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.schema import PURCHASE_SCHEMA


def connection_properties() -> dict[str, str]:
    url = os.environ.get("REBOUND_JDBC_URL")
    if not url:
        raise RuntimeError("REBOUND_JDBC_URL is not set")
    props = {"url": url}
    for key, env in (("user", "REBOUND_JDBC_USER"), ("password", "REBOUND_JDBC_PASSWORD"), ("driver", "REBOUND_JDBC_DRIVER")):
        if os.environ.get(env):
            props[key] = os.environ[env]
    return props


def write_purchases(df: DataFrame, table: str, mode: str = "overwrite", batch_size: int = 10000) -> None:
    """Write the purchase rows with batched inserts, one connection per partition."""
    (
        df.select(*[f.name for f in PURCHASE_SCHEMA.fields])
        .write.format("jdbc")
        .options(**connection_properties())
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .mode(mode)
        .save()
    )


def read_purchases(spark: SparkSession, table: str, partitions: int = 16) -> DataFrame:
    """Read the table back in ``partitions`` parallel id ranges, typed as the purchase schema."""
    props = connection_properties()
    bounds = (
        spark.read.format("jdbc").options(**props)
        .option("query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}")
        .load()
        .first()
    )
    lo, hi = (bounds[0], bounds[1]) if bounds and bounds[0] is not None else (0, 0)
    df = (
        spark.read.format("jdbc").options(**props)
        .option("dbtable", table)
        .option("partitionColumn", "id")
        .option("lowerBound", int(lo))
        .option("upperBound", int(hi) + 1)
        .option("numPartitions", partitions)
        .load()
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PURCHASE_SCHEMA.fields])
