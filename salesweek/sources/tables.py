"""Readers for the four inputs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesweek.sources.schemas import (
    CALENDAR_SCHEMA,
    PRODUCT_SCHEMA,
    SALES_SCHEMA,
    STORE_SCHEMA,
)

TABLE_NAMES = {
    "sales": "sales_txn",
    "calendar": "retail_calendar",
    "product": "product_dim",
    "store": "store_dim",
}


@dataclass(frozen=True)
class SalesTables:
    """The sales fact and its three dimensions, as delivered."""

    sales: DataFrame
    calendar: DataFrame
    product: DataFrame
    store: DataFrame


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet under a declared schema (columns selected by name)."""
    return spark.read.schema(schema).parquet(path)


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Parquet at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or "") or "Path does not exist" in str(err):
            return None
        raise


@contextmanager
def open_folders(spark: SparkSession, most: int = 8) -> Iterator[None]:
    """Let a task that writes to partition folders keep up to ``most`` of them open.

    Otherwise Spark sorts each task's rows by folder first, which holds them all in memory or on disk.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_tables(spark: SparkSession, folder: str) -> SalesTables:
    """Read ``sales_txn``, ``retail_calendar``, ``product_dim`` and ``store_dim``
    from ``folder``, each stored as ``<name>.parquet``."""
    base = folder.rstrip("/")
    return SalesTables(
        sales=read_parquet(spark, f"{base}/sales_txn.parquet", SALES_SCHEMA),
        calendar=read_parquet(spark, f"{base}/retail_calendar.parquet", CALENDAR_SCHEMA),
        product=read_parquet(spark, f"{base}/product_dim.parquet", PRODUCT_SCHEMA),
        store=read_parquet(spark, f"{base}/store_dim.parquet", STORE_SCHEMA),
    )


def read_csv_tables(spark: SparkSession, calendar: str, product: str, sales: str,
                    store: str) -> SalesTables:
    """Read the four inputs delivered as CSV files with a header line."""
    from salesweek.sources.csv import read_csv

    return SalesTables(
        sales=read_csv(spark, sales, SALES_SCHEMA, optional=("saleId", "loadTs")),
        calendar=read_csv(spark, calendar, CALENDAR_SCHEMA, optional=("weeknumberofseason",)),
        product=read_csv(spark, product, PRODUCT_SCHEMA),
        store=read_csv(spark, store, STORE_SCHEMA, optional=("country",)),
    )
