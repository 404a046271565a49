"""Invariants across the weekly forms: long, dense, wide and document totals agree."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesweek.operators import documents as docs
from salesweek.operators import weekly as wk
from salesweek.operators.enrich import SERIES_COLUMNS, enrich
from salesweek.operators.calendar import complete_calendar, year_weeks
from salesweek.sources.tables import SalesTables, read_tables


@pytest.fixture(params=["sf0.001", "odd"])
def prepared(request, spark, data_root):
    tables = read_tables(spark, str(data_root / request.param))
    cal = complete_calendar(tables.calendar)
    return tables, cal, enrich(tables, calendar_weeks=cal)


def _by_series(df, value):
    return {tuple(r[:5]): r[5] for r in df.groupBy(*SERIES_COLUMNS)
            .agg(F.coalesce(F.sum(value), F.lit(0))).collect()}


def test_enrichment_keeps_every_row(prepared):
    tables, _, enriched = prepared
    assert enriched.count() == tables.sales.count()


def test_dense_and_wide_keep_the_totals(prepared):
    _, cal, enriched = prepared
    weekly = wk.weekly_totals(enriched)
    dated = weekly.where(F.col("year").isNotNull())
    dense = wk.dense_weekly(weekly, cal)
    assert _by_series(dense, "weekly_sales") == _by_series(dated, "weekly_sales")
    assert _by_series(dense, "weekly_units") == _by_series(dated, "weekly_units")
    wide = wk.pivot_weeks(weekly, cal, "weekly_sales")
    row_sums = {tuple(r[:5]): sum((v for v in r[5:] if v is not None), Decimal(0))
                for r in wide.collect()}
    assert row_sums == _by_series(dense, "weekly_sales")
    # Every series has exactly the weeks of its year.
    weeks = {r["year"]: len(r["weeks"]) for r in year_weeks(cal).collect()}
    per_series = dense.groupBy(*SERIES_COLUMNS).count().collect()
    assert all(r["count"] == weeks[r["year"]] for r in per_series)


def test_documents_reconcile_every_year(prepared):
    _, cal, enriched = prepared
    rows = docs.reconcile(enriched, cal).collect()
    assert rows and all(r["ok"] for r in rows)


def test_input_order_changes_nothing(spark, prepared):
    tables, cal, enriched = prepared
    shuffled = SalesTables(sales=tables.sales.orderBy(F.rand(11)).repartition(5),
                           calendar=tables.calendar.orderBy(F.rand(5)),
                           product=tables.product, store=tables.store)
    again = enrich(shuffled, calendar_weeks=complete_calendar(shuffled.calendar))
    a = sorted(map(repr, wk.weekly_totals(enriched).collect()))
    b = sorted(map(repr, wk.weekly_totals(again).collect()))
    assert a == b
