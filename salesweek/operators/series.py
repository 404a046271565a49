"""Series identity: key texts, distinct series and key collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesweek.functions.keys import coded_key, spec_key
from salesweek.operators.enrich import SERIES_COLUMNS


def series_keys(enriched: DataFrame) -> DataFrame:
    """One row per distinct series (undated sales included, with null year),
    with its coded key and its specified key."""
    return (enriched.select(*SERIES_COLUMNS).distinct()
            .select(*SERIES_COLUMNS, coded_key().alias("coded_key"),
                    spec_key().alias("spec_key")))


def distinct_keys(enriched: DataFrame) -> DataFrame:
    """Distinct coded key texts over all sales; undated sales give keys without a year."""
    return enriched.select(coded_key().alias("key")).distinct()


def distinct_series(enriched: DataFrame) -> DataFrame:
    """Each dated series with its coded key; two series may share a key text."""
    dated = enriched.where(F.col("year").isNotNull()).select(*SERIES_COLUMNS).distinct()
    return dated.select(coded_key().alias("key"), *SERIES_COLUMNS)


def key_collisions(enriched: DataFrame) -> DataFrame:
    """Coded key texts shared by two or more dated series, with how many."""
    return (distinct_series(enriched).groupBy("key").agg(F.count(F.lit(1)).alias("series"))
            .where(F.col("series") > 1))
