"""Lookup joins of the sales fact to a dimension.

Each is one plain left join that reads the fact once. Spark broadcasts the dimension when its size
allows, so that the fact stays where it is. A larger one is joined with a shuffle, where adaptive
execution splits the partitions of hot keys and of null keys. Nothing here runs a job of its own,
so the same joins serve batches and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Left join keeping every fact row; the dimension's key column is dropped.

    Keys compare exactly (no trimming, case kept).  A dimension key that
    occurs twice would multiply fact rows, so dimension keys must be unique.
    """
    side = dim.withColumnRenamed(dim_key, "__dim_key")
    return fact.join(side, fact[fact_key] == side["__dim_key"], "left").drop("__dim_key")


def match_flag(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: true when ``fact_key`` matches a row of ``dim``."""
    keys = dim.select(F.col(dim_key).alias("__key"), F.lit(True).alias(flag))
    return lookup_join(fact, keys, fact_key, "__key").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
