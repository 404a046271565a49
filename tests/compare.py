"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

TABLES = ("sales_txn", "retail_calendar", "product_dim", "store_dim")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v.to_integral_value() else str(v.normalize()))
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", round(v, float_digits))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        # Collected maps arrive in hash order, so entries compare as a set.
        return ("map", tuple(sorted(((k, _norm(x, float_digits)) for k, x in v.items()),
                                    key=repr)))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x, float_digits) for x in v))
    return v


def normalise_rows(rows, float_digits: int = 6):
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, float_digits: int = 6):
    """Assert that ``df`` and ``sql`` hold the same rows, column by column."""
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = normalise_rows(spark_rows(df), float_digits)
    want = normalise_rows(expected, float_digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
    return sum(got.values())


def parse_json(text):
    return json.loads(text, parse_float=decimal.Decimal) if text is not None else None
