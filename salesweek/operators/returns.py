"""Returned units matched to the sales they came from, first in, first out.

The units that a store sold of a product stand in one line, in order of sale, and returns take them
from its front. Where a sale or return stands follows from running sums: over days first, of which a
product and store have few, and then within each day. Both are intervals on the line, and they are
joined by short stretches of it, so that neither a best-seller's sales nor its returns meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesweek.functions.measures import units
from salesweek.plans.ledger import current_rows

PAIR = ("productId", "storeId")
#: Units of a line that are matched together.
STRETCH = 64


def _by_stretch(rows: DataFrame, first: Column, end: Column) -> DataFrame:
    """``rows`` once for each stretch of the line that their units ``first`` to ``end`` touch; those without units go."""
    stretches = F.sequence(F.floor(first / STRETCH), F.floor((end - 1) / STRETCH))
    return rows.where(first < end).withColumn("stretch", F.explode(stretches))


def match_returns(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """``returnId``, ``saleId``, ``units`` and ``days`` for every return and sale matched.

    ``sales`` are as delivered, and the current version of each counts. A return takes units of the
    same product and store sold on its day or before, the oldest first; returns take turns by day and
    id. Units without a sale form a row with null ``saleId`` and ``days``.
    """
    current = current_rows(sales.withColumn("first_load", F.col("loadTs"))).select(
        "saleId", *PAIR, "dateId", units("salesUnits").cast("bigint").alias("units")).where("units != 0")
    days = F.broadcast(calendar.select(F.col("datekey").alias("known")))  # one row for each day
    lines = current.join(days, current["dateId"] == days["known"], "left").where("units < 0 or known is not null")
    placed = F.col("known").isNotNull() & F.col("productId").isNotNull() & F.col("storeId").isNotNull()
    lost = lines.where(~placed & (F.col("units") < 0)).select("saleId", (-F.col("units")).alias("units"))
    lines = lines.where(placed).select("saleId", *PAIR, "dateId", F.greatest("units", F.lit(0)).alias("sold"),
                                       F.greatest(-F.col("units"), F.lit(0)).alias("returned"))

    past = Window.partitionBy(*PAIR).orderBy("dateId")
    daily = lines.groupBy(*PAIR, "dateId").agg(F.sum("sold").alias("day_sold"), F.sum("returned").alias("day_returned"))
    daily = daily.withColumns({"sold_by": F.sum("day_sold").over(past), "asked_by": F.sum("day_returned").over(past)})
    # Never more units are taken than were sold by then: what is short on a day stays unmatched.
    taken_by = F.col("asked_by") + F.least(F.lit(0), F.min(F.col("sold_by") - F.col("asked_by")).over(past))
    daily = daily.withColumn("taken_by", taken_by).select(
        *PAIR, "dateId", "sold_by", (F.col("sold_by") - F.col("day_sold")).alias("sold_before"),
        F.coalesce(F.lag("taken_by").over(past), F.lit(0)).alias("taken_before"),
        F.max("taken_by").over(Window.partitionBy(*PAIR)).alias("taken"))
    turn = Window.partitionBy(*PAIR, "dateId").orderBy("saleId").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.join(daily, [*PAIR, "dateId"]).withColumns(
        {"sold_end": F.col("sold_before") + F.sum("sold").over(turn), "asked_end": F.col("taken_before") + F.sum("returned").over(turn)})

    end = F.least("asked_end", "sold_by")
    returns = lines.where("returned > 0").select(
        *PAIR, F.col("saleId").alias("returnId"), F.col("dateId").alias("return_day"), "returned",
        F.least(F.col("asked_end") - F.col("returned"), "sold_by").alias("from"), end.alias("to"))
    sold = lines.where("sold > 0").select(
        *PAIR, "saleId", "dateId", (F.col("sold_end") - F.col("sold")).alias("start"), F.least("sold_end", "taken").alias("end"))
    first = F.greatest("from", "start")
    matched = (_by_stretch(returns, F.col("from"), F.col("to"))
               .join(_by_stretch(sold, F.col("start"), F.col("end")), [*PAIR, "stretch"])
               .where((first < F.least("to", "end")) & (F.floor(first / STRETCH) == F.col("stretch")))
               .select("returnId", "saleId", (F.least("to", "end") - first).alias("units"),
                       (F.col("return_day") - F.col("dateId")).alias("days")))
    short = returns.select(F.col("returnId").alias("saleId"), (F.col("returned") - F.col("to") + F.col("from")).alias("units"))
    unmatched = short.where("units > 0").unionByName(lost).select(
        F.col("saleId").alias("returnId"), F.lit(None).cast("string").alias("saleId"), "units", F.lit(None).cast("bigint").alias("days"))
    return matched.unionByName(unmatched)
