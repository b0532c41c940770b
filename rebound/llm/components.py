"""Connected components of a link table, by alternating star contraction.

Each round re-hangs every node's neighbours on the smallest node it knows, first the larger
neighbours and then the smaller ones, so that a component collapses to a star around its smallest
node in about log(n) rounds.  Minima are aggregated and stored before rows are joined back, so a
node with millions of links is pre-combined on the map side and its rows can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.llm.storage import materialise


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = both.select(F.col("high").alias("node"), F.col("low").alias("next"))
    smallest = around.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("smallest"))
    smallest = materialise(smallest, "component-minima")
    return (
        around.where("next > node")
        .join(smallest, "node")
        .select(F.col("next").alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    smallest = materialise(links.groupBy("high").agg(F.min("low").alias("smallest")), "component-minima")
    moved = links.join(smallest, "high").where("low > smallest").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("smallest").alias("low"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every linked node but the roots.

    Links without an end and links of a node to itself are ignored; no links give no rows.
    """
    ends = [F.greatest(left, right).alias("high"), F.least(left, right).alias("low")]
    links = links.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
    links = materialise(links.select(*ends).distinct(), "component-links")
    before = _state(links)
    while before[0]:
        links = materialise(_hang_smaller(_hang_larger(links)), "component-links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
