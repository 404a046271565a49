"""Enriching the sales fact from its dimensions.

Every sale is kept: the three joins are left joins on exact keys, so a sale
with an unknown or null product, store or day gets null attributes.  The
measures are typed by the lenient parsers; the coded key is not stored,
because grouping uses the attribute columns themselves (two series may
share a key text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesweek.functions.measures import amount, amount_strict, units, units_strict
from salesweek.operators.calendar import complete_calendar
from salesweek.operators.joins import lookup_join
from salesweek.sources.tables import SalesTables

PRODUCT_COLUMNS = ("division", "gender", "category")
SERIES_COLUMNS = ("division", "gender", "category", "channel", "year")
WEEKLY_KEY = SERIES_COLUMNS + ("week",)


def join_calendar(sales: DataFrame, calendar_weeks: DataFrame, basis: str = "calendar",
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Attach ``year`` and ISO ``week`` of the sale day (``dateId = datekey``).

    ``basis='calendar'`` takes the calendar year, so 31 December can carry
    week 1; ``basis='iso'`` takes the ISO week-year.  ``extra`` names more
    calendar columns to carry (for example ``cal_date``).  The calendar has
    one row per day, so it is always broadcast.
    """
    year_col = "datecalendaryear" if basis == "calendar" else "iso_year"
    cal = calendar_weeks.select(
        "datekey", F.col(year_col).alias("year"), "week", *extra)
    return lookup_join(sales, F.broadcast(cal), "dateId", "datekey")


def join_product(sales: DataFrame, product: DataFrame,
                 columns: tuple[str, ...] = PRODUCT_COLUMNS) -> DataFrame:
    """Attach the product hierarchy by exact ``productId = productid``."""
    return lookup_join(sales, product.select("productid", *columns), "productId", "productid")


def join_store(sales: DataFrame, store: DataFrame,
               columns: tuple[str, ...] = ("channel", "country")) -> DataFrame:
    """Attach the store's channel and country by exact ``storeId = storeid``."""
    return lookup_join(sales, store.select("storeid", *columns), "storeId", "storeid")


def typed_measures(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``net_sales`` decimal(18,2) and ``sales_units`` int.

    Lenient typing turns unreadable text into null; ``strict`` fails the job
    on the first unreadable amount or unit text instead.
    """
    if strict:
        return sales.withColumns({"net_sales": amount_strict("netSales"),
                                  "sales_units": units_strict("salesUnits")})
    return sales.withColumns({"net_sales": amount("netSales"),
                              "sales_units": units("salesUnits")})


def enrich(tables: SalesTables, basis: str = "calendar", calendar_weeks: DataFrame | None = None,
           extra_calendar: tuple[str, ...] = (),
           product_columns: tuple[str, ...] = PRODUCT_COLUMNS,
           store_columns: tuple[str, ...] = ("channel",),
           strict_measures: bool = False) -> DataFrame:
    """Every sale with typed measures, year, ISO week, product hierarchy and channel.

    Columns: ``saleId, net_sales, sales_units, year, week, division, gender,
    category, channel`` plus any ``extra_calendar`` columns and ``loadTs``,
    ``productId``, ``storeId``.  A dimension of which no columns are asked for
    is not read.  The row count equals the fact's.
    """
    cal = calendar_weeks if calendar_weeks is not None else complete_calendar(tables.calendar)
    out = typed_measures(tables.sales, strict_measures).select(
        "saleId", "net_sales", "sales_units", "dateId", "productId", "storeId", "loadTs")
    out = join_calendar(out, cal, basis, extra_calendar)
    if product_columns:
        out = join_product(out, tables.product, product_columns)
    return join_store(out, tables.store, store_columns) if store_columns else out


def enriched_sales(tables: SalesTables, basis: str = "calendar") -> DataFrame:
    """The enriched fact in its published column order."""
    return enrich(tables, basis).select(
        "saleId", "net_sales", "sales_units", "year", "week",
        "division", "gender", "category", "channel")
