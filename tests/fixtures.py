"""Small hand-built inputs for edge cases (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

from salesweek.sources.schemas import (
    CALENDAR_SCHEMA,
    PRODUCT_SCHEMA,
    SALES_SCHEMA,
    STORE_SCHEMA,
)
from salesweek.sources.tables import SalesTables

EPOCH = dt.date(1990, 1, 1)
LOADED = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def datekey(day: dt.date) -> int:
    return (day - EPOCH).days


def calendar_rows(first: dt.date, last: dt.date, shuffle: bool = True):
    rows = []
    day = first
    while day <= last:
        rows.append((datekey(day), day.day, day.year, 1))
        day += dt.timedelta(days=1)
    if shuffle:
        random.Random(3).shuffle(rows)
    return rows


def tables(spark, sales, calendar=None, products=None, stores=None) -> SalesTables:
    """``sales``: tuples (saleId, netSales, salesUnits, storeId, day or dateId, productId)."""
    cal = calendar if calendar is not None else calendar_rows(dt.date(2018, 1, 1),
                                                              dt.date(2018, 12, 31))
    products = products if products is not None else [
        ("00910400000017", "APPAREL", "KIDS", "CRICKET"),
        ("00910400000024", "FOOTWEAR", "MENS", "COLLECTIONS")]
    stores = stores if stores is not None else [("9001", "Digital", "INDIA"),
                                                ("9002", "Store", "CHINA  ")]
    fact = []
    for sale in sales:
        sale_id, net, units, store, day, product = sale[:6]
        loaded = sale[6] if len(sale) > 6 else LOADED
        key = datekey(day) if isinstance(day, dt.date) else day
        fact.append((sale_id, net, units, store, key, product, loaded))
    return SalesTables(
        sales=spark.createDataFrame(fact, SALES_SCHEMA),
        calendar=spark.createDataFrame(cal, CALENDAR_SCHEMA),
        product=spark.createDataFrame(products, PRODUCT_SCHEMA),
        store=spark.createDataFrame(stores, STORE_SCHEMA))
