"""Reports attaching dimensions to the fact, one join at a time and all together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesweek.operators import enrich as en
from salesweek.operators.calendar import complete_calendar
from salesweek.reports.common import load
from salesweek.reports.sql import oracle


def join_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with the calendar year and ISO week of its day."""
    tables = load(spark, folder)
    return en.join_calendar(tables.sales, complete_calendar(tables.calendar))


JOIN_CALENDAR_SQL = oracle("""
select s.*, c.datecalendaryear as year, c.week
from sales_txn s left join calendar_weeks c on s.dateId = c.datekey
""")


def join_product(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its product hierarchy, by exact product code."""
    tables = load(spark, folder)
    return en.join_product(tables.sales, tables.product)


JOIN_PRODUCT_SQL = oracle("""
select s.*, p.division, p.gender, p.category
from sales_txn s left join product_dim p on s.productId = p.productid
""")


def join_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its store's channel and country, by exact store code."""
    tables = load(spark, folder)
    return en.join_store(tables.sales, tables.store)


JOIN_STORE_SQL = oracle("""
select s.*, st.channel, st.country
from sales_txn s left join store_dim st on s.storeId = st.storeid
""")


def enriched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with typed measures, year, ISO week, product hierarchy and channel."""
    return en.enriched_sales(load(spark, folder))


ENRICHED_SALES_SQL = oracle("""
select saleId, net_sales, sales_units, year, week, division, gender, category, channel
from enriched
""")
