"""How many different products each channel sold in any period, from small daily summaries.

Every delivery of sales adds one sketch per day and channel; sketches of the same day are united when
read. A period is made up of few blocks of days: of 1, 2, 4, ... days, the largest that fit. A year thus
takes about 16 unions instead of 365.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesweek.operators.calendar import complete_calendar
from salesweek.operators.enrich import join_calendar, join_store
from salesweek.sources.runs import RunTable
from salesweek.sources.tables import SalesTables

#: Sketches have 2^14 registers: a standard error of 0.8%, and at most 16 KB.
REGISTERS = 14
#: The longest blocks have 2^8 days.
LEVELS = 8


def _united(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cal_date", "channel").agg(F.hll_union_agg("products").alias("products"))


def _summaries(folder: str) -> RunTable:
    return RunTable(folder, "cal_date date, channel string, products binary", ("cal_date", "channel"), _united, buckets=8)


def add_sales(sales: DataFrame, tables: SalesTables, folder: str) -> int:
    """Add a delivery's sales to the summaries in ``folder``; sales that were added before change nothing."""
    spark, table = sales.sparkSession, _summaries(folder)
    dated = join_calendar(sales, complete_calendar(tables.calendar), extra=("cal_date",)).where("cal_date is not null")
    sketches = join_store(dated, tables.store, ("channel",)).groupBy("cal_date", "channel").agg(
        F.hll_sketch_agg("productId", F.lit(REGISTERS)).alias("products"))
    run = table.next_run(spark)
    table.write(sketches, run)
    table.commit(spark, run)
    return run


def _blocks_of(first: Column, last: Column, level: int) -> Column:
    """Numbers of the blocks of 2^``level`` days that lie within a period while no larger block around them does."""
    low, high = F.ceil(first / 2 ** level), F.floor((last + 1) / 2 ** level) - 1
    within = F.when(low <= high, F.sequence(low, high)) if level == LEVELS else F.when(
        low <= high, F.array_distinct(F.array(F.when(low % 2 != 0, low), F.when(high % 2 == 0, high))))
    return F.transform(F.filter(within, lambda n: n.isNotNull()), lambda n: F.struct(F.lit(level).alias("level"), n.alias("block")))


def distinct_products(spark: SparkSession, folder: str, periods: DataFrame) -> DataFrame:
    """``channel``, ``first_day``, ``last_day`` and ``products_est`` for each period and channel that sold in it.

    ``periods`` has ``first_day`` and ``last_day``, both included; periods may overlap.
    """
    daily = _summaries(folder).read(spark)
    if daily is None:
        raise ValueError(f"no sales have been added to {folder}")
    day = F.unix_date("cal_date")
    levels = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), F.floor(day / 2 ** n).alias("block")) for n in range(LEVELS + 1)]))
    blocks = daily.select("channel", "products", levels.alias("of")).groupBy("of", "channel").agg(
        F.hll_union_agg("products").alias("products"))
    first, last = F.unix_date("first_day"), F.unix_date("last_day")
    parts = F.concat(*[F.coalesce(_blocks_of(first, last, n), F.array().cast("array<struct<level:int,block:bigint>>"))
                       for n in range(LEVELS + 1)])
    asked = periods.select("first_day", "last_day").distinct().withColumn("of", F.explode(parts))
    return asked.join(blocks, "of").groupBy("channel", "first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("products")).cast("double").alias("products_est"))


def years_to_sundays(calendar: DataFrame) -> DataFrame:
    """For every Sunday in the calendar the 364 days that end on it."""
    return complete_calendar(calendar).where(F.dayofweek("cal_date") == 1).select(
        F.date_sub("cal_date", 363).alias("first_day"), F.col("cal_date").alias("last_day"))
