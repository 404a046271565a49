"""Data-quality checks of the raw sales feed and the dimensions.

Repeated rows are counted after one shuffle by sale id, orphans by
joins against the dimensions, never-sold products by
an anti join against the distinct product codes of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesweek.functions.measures import amount_is_bad, units_is_bad
from salesweek.functions.time import utc_date
from salesweek.operators.joins import match_flag
from salesweek.plans.ingest import SALES_COLUMNS
from salesweek.sources.tables import SalesTables


def with_match_flags(tables: SalesTables) -> DataFrame:
    """The fact with ``has_product``, ``has_store`` and ``has_date`` flags."""
    out = match_flag(tables.sales, tables.product, "productId", "productid", "has_product")
    out = match_flag(out, tables.store, "storeId", "storeid", "has_store")
    return match_flag(out, tables.calendar, "dateId", "datekey", "has_date")


def unmatched_sales(tables: SalesTables) -> DataFrame:
    """Fact rows whose product, store or day is missing from the dimensions."""
    flagged = with_match_flags(tables)
    return (flagged.select(*SALES_COLUMNS,
                           (~F.col("has_product")).alias("no_product"),
                           (~F.col("has_store")).alias("no_store"),
                           (~F.col("has_date")).alias("no_date"))
            .where(F.col("no_product") | F.col("no_store") | F.col("no_date")))


def _never_referenced(dim: DataFrame, dim_key: str, fact: DataFrame, fact_key: str) -> DataFrame:
    used = (fact.where(F.col(fact_key).isNotNull())
            .select(F.col(fact_key).alias("__used")).distinct())
    return dim.join(used, dim[dim_key] == F.col("__used"), "left_anti")


def products_never_sold(tables: SalesTables) -> DataFrame:
    """Products no sale refers to, compared exactly as text."""
    return _never_referenced(tables.product, "productid", tables.sales, "productId")


def stores_without_sales(tables: SalesTables) -> DataFrame:
    """Stores no sale refers to; a padded store code in a sale does not count."""
    return _never_referenced(tables.store, "storeid", tables.sales, "storeId")


def duplicate_sales(sales: DataFrame) -> DataFrame:
    """Sale ids delivered on more than one row.

    Rows are shuffled once, by ``saleId``; all counts follow from that.
    ``same_content`` is true when the rows differ at most in ``loadTs``.
    """
    content = F.struct(*[c for c in SALES_COLUMNS if c != "loadTs"])
    rows = sales.repartition("saleId").groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = rows.groupBy("saleId").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("loadTs").alias("loads"),
        F.min("loadTs").alias("first_load"),
        F.max("loadTs").alias("last_load"),
        F.min(content).eqNullSafe(F.max(content)).alias("same_content"))
    return (per_id.where(F.col("copies") > 1)
            .select("saleId", "copies",
                    (F.col("copies") - F.col("distinct_rows")).alias("exact_copies"),
                    "loads", "first_load", "last_load", "same_content"))


def delay_bucket(days) -> F.Column:
    """``0-1``, ``2-7``, ``8-30``, ``31-90`` or ``91+`` days; negative delays are ``0-1``."""
    return (F.when(days <= 1, "0-1").when(days <= 7, "2-7").when(days <= 30, "8-30")
            .when(days <= 90, "31-90").otherwise("91+"))


def late_sales_profile(enriched: DataFrame) -> DataFrame:
    """Rows and amounts per sale week and delay bucket (needs ``cal_date``)."""
    dated = enriched.where(F.col("cal_date").isNotNull())
    days = F.datediff(utc_date("loadTs"), F.col("cal_date"))
    return (dated.groupBy("year", "week", delay_bucket(days).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_sales").alias("net_sales")))


def sales_quality_profile(tables: SalesTables) -> DataFrame:
    """One row profiling the feed: nulls, unreadable measures, orphans, repeats.

    Three aggregation levels, each pre-aggregated before its shuffle: whole
    rows (for repeats), sale ids (for repeated ids), then one global row.
    """
    flagged = with_match_flags(tables)
    metrics = {
        "null_net": F.col("netSales").isNull(),
        "null_units": F.col("salesUnits").isNull(),
        "null_store": F.col("storeId").isNull(),
        "null_product": F.col("productId").isNull(),
        "null_date": F.col("dateId").isNull(),
        "bad_net": amount_is_bad("netSales"),
        "bad_units": units_is_bad("salesUnits"),
        "unknown_product": F.col("productId").isNotNull() & ~F.col("has_product"),
        "unknown_store": F.col("storeId").isNotNull() & ~F.col("has_store"),
        "unknown_date": F.col("dateId").isNotNull() & ~F.col("has_date"),
    }
    per_row = flagged.groupBy(*SALES_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.first(cond).alias(name) for name, cond in metrics.items()])
    per_id = per_row.groupBy("saleId").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("loadTs").alias("min_load"),
        F.max("loadTs").alias("max_load"),
        *[F.sum(F.when(F.col(name), F.col("n")).otherwise(0)).alias(name) for name in metrics])
    return per_id.agg(
        F.sum("n").cast("bigint").alias("rows"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in metrics],
        (F.sum("n") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_ids"),
        F.min("min_load").alias("min_load"),
        F.max("max_load").alias("max_load"))


def attribute_variants(tables: SalesTables) -> DataFrame:
    """Spellings of a dimension attribute that merge once trimmed and upper-cased."""
    values = None
    for dim, columns in ((tables.product, ("division", "gender", "category")),
                         (tables.store, ("channel",))):
        for c in columns:
            part = dim.select(F.lit(c).alias("attribute"), F.col(c).alias("raw_value"))
            values = part if values is None else values.unionByName(part)
    counted = (values.where(F.col("raw_value").isNotNull())
               .groupBy("attribute", "raw_value").agg(F.count(F.lit(1)).alias("dim_rows"))
               .withColumn("normal", F.upper(F.regexp_replace("raw_value", r"(?U)^\s+|\s+$", ""))))
    spellings = (counted.groupBy("attribute", "normal")
                 .agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") > 1))
    return (counted.join(spellings, ["attribute", "normal"], "left_semi")
            .select("attribute", "raw_value", "normal", "dim_rows"))




def restatement_share(enriched: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per sale week: net sales known ``grace_days`` after the week ended, the final
    total, and the share that arrived later (needs ``cal_date``).

    A weekly report cut a week after the week closes misses the late rows;
    ``late_share`` says how much of the final figure they are.
    """
    dated = enriched.where(F.col("cal_date").isNotNull())
    # The ISO week of the sale day ends on the Sunday on or after it
    # (dayofweek counts Sunday as 1 and Saturday as 7).
    week_end = F.date_add(F.col("cal_date"), (8 - F.dayofweek("cal_date")) % 7)
    on_time = utc_date("loadTs") <= F.date_add(week_end, grace_days)
    zero = F.lit(0).cast("decimal(28,2)")
    out = dated.groupBy("year", "week").agg(
        F.coalesce(F.sum(F.when(on_time, F.col("net_sales"))), zero).alias("net_on_time"),
        F.coalesce(F.sum("net_sales"), zero).alias("net_final"),
        F.count(F.when(~on_time, 1)).alias("late_lines"),
        F.count(F.lit(1)).alias("lines"))
    share = F.when(F.col("net_final") != 0,
                   (F.col("net_final") - F.col("net_on_time")).cast("double")
                   / F.col("net_final").cast("double"))
    return out.withColumn("late_share", share)
