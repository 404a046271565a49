"""CSV columns are found by header name (all rows made up for the test)."""

import os

import pytest
from salesweek.sources.schemas import SALES_SCHEMA
from salesweek.sources.tables import read_csv_tables


def _file(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_sales_without_load_time(spark, scratch_dir):
    sales = _file(scratch_dir, "s.csv", "netSales,salesUnits,storeId,dateId,productId\n1.50,2,01,7,003\n")
    other = {"calendar": "datekey,datecalendarday,datecalendaryear\n1,1,2020\n",
             "product": "productid,division,gender,category\n1,A,B,C\n", "store": "storeid,channel\n1,Store\n"}
    paths = {name: _file(scratch_dir, f"{name}.csv", text) for name, text in other.items()}
    tables = read_csv_tables(spark, sales=sales, **paths)
    assert tables.sales.schema == SALES_SCHEMA
    assert [tuple(r) for r in tables.sales.collect()] == [(None, "1.50", "2", "01", 7, "003", None)]
    assert tables.store.first()["country"] is None
