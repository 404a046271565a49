"""Declared schemas, table readers and document writers."""

from salesweek.sources.schemas import (
    CALENDAR_SCHEMA,
    PRODUCT_SCHEMA,
    SALES_SCHEMA,
    STORE_SCHEMA,
)
from salesweek.sources.tables import SalesTables, read_tables

__all__ = [
    "CALENDAR_SCHEMA",
    "PRODUCT_SCHEMA",
    "SALES_SCHEMA",
    "STORE_SCHEMA",
    "SalesTables",
    "read_tables",
]
