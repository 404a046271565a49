"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesweek.llm.frames import saved, spread_join


def _to_lowest(edges: DataFrame, key: str, other: str) -> DataFrame:
    """Each edge with ``lowest``: the smallest node that ``key`` has an edge to, or ``key``."""
    both = edges.select(F.col(key).alias("node"), F.col(other).alias("next"))
    if key == "low":
        both = both.unionByName(edges.select(F.col("high").alias("node"), F.col("low").alias("next")))
    lowest = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("lowest"))
    return spread_join(edges.withColumnRenamed(key, "node"), lowest, "node", F.col(other))


def component_roots(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``a``, ``b``) but the roots themselves.

    The root is the smallest node of the component. Two steps alternate until nothing changes:
    every node's larger neighbours are linked to its smallest neighbour, then its smaller ones.
    No node's neighbours ever meet in one task, and each step's edges are checkpointed.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges, before = saved(edges.distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        larger = _to_lowest(edges, "low", "high").select("high", F.col("lowest").alias("low")).distinct()
        smaller = _to_lowest(larger, "high", "low")
        both = F.array(F.struct(F.col("node").alias("high"), F.col("lowest").alias("low")),
                       F.struct(F.col("low").alias("high"), F.col("lowest").alias("low")))
        edges = saved(smaller.select(F.explode(both).alias("edge")).select("edge.*")
                      .where("high != low").distinct())
