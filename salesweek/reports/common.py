"""Shared building blocks of the named reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesweek.operators.calendar import complete_calendar
from salesweek.operators.enrich import PRODUCT_COLUMNS, enrich
from salesweek.sources.tables import SalesTables, read_tables


def load(spark: SparkSession, folder: str) -> SalesTables:
    return read_tables(spark, folder)


def enriched_and_calendar(spark: SparkSession, folder: str, basis: str = "calendar",
                          extra_calendar: tuple[str, ...] = (),
                          product_columns: tuple[str, ...] = PRODUCT_COLUMNS,
                          store_columns: tuple[str, ...] = ("channel",),
                          ) -> tuple[DataFrame, DataFrame]:
    """The enriched fact and the completed calendar it was joined to.

    Only dimensions whose columns are asked for are read.
    """
    tables = load(spark, folder)
    cal = complete_calendar(tables.calendar)
    enriched = enrich(tables, basis, calendar_weeks=cal, extra_calendar=extra_calendar,
                      product_columns=product_columns, store_columns=store_columns)
    return enriched, cal
