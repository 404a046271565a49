"""One document per series: attributes plus two labelled week series.

Two layouts are offered.

``nested`` (as specified): upper-cased attributes, so ``Digital`` and
``DIGITAL`` merge; ``year`` as ``RY`` plus two digits; ``uniqueKey`` of
year, channel, division, gender and category; ``dataRows`` an array of
``{rowId, dataRow}`` structs whose ``dataRow`` maps ``W<n>`` to the week's
true sum, in ascending week order, zero for unsold weeks.

``encoded`` (the legacy layout): attributes as delivered,
``key`` of division, gender, category, channel and year, the year as text,
and each ``{rowId, dataRow}`` serialised to JSON text with ``dataRow``
itself JSON text.

Both come from one aggregation carrying both measures, so net sales and
units need no second pass or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesweek.functions.keys import coded_key, year_label
from salesweek.operators.enrich import SERIES_COLUMNS
from salesweek.operators.weekly import series_weeks, weekly_totals, with_year_weeks

NET_LABEL = "Net Sales"
UNITS_LABEL = "Sales Units"
ATTRIBUTES = ("division", "gender", "category", "channel")


def week_label(week: Column) -> Column:
    """``W`` plus the week number: 7 -> ``W7``."""
    return F.concat(F.lit("W"), week.cast("string"))


def week_map(field: str, value_type: str) -> Column:
    """``W<n>`` -> value for every week in ``weeks`` (ascending), zero when unsold.

    Built with ``transform`` over the sorted week list and
    ``map_from_entries``, which keeps the entries in week order.
    """
    zero = F.lit(0).cast(value_type)
    return F.map_from_entries(F.transform("weeks", lambda w: F.struct(
        week_label(w).alias("key"),
        F.coalesce(F.try_element_at(F.col("by_week"), w)[field].cast(value_type), zero)
        .alias("value"))))


def upper_attributes(enriched: DataFrame, columns: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """Upper-case the attribute columns (untrimmed) so case variants merge."""
    return enriched.withColumns({c: F.upper(F.col(c)) for c in columns})


def series_maps(enriched: DataFrame, calendar_weeks: DataFrame, basis: str = "calendar",
                upper: bool = True) -> DataFrame:
    """Per dated series: the five series columns, ``weeks`` and ``by_week``."""
    dated = enriched.where(F.col("year").isNotNull())
    if upper:
        dated = upper_attributes(dated)
    weekly = weekly_totals(dated)
    return with_year_weeks(series_weeks(weekly), calendar_weeks, basis)


def nested_from_series(framed: DataFrame) -> DataFrame:
    value_type = "decimal(28,2)"
    data_rows = F.array(
        F.struct(F.lit(NET_LABEL).alias("rowId"), week_map("net", value_type).alias("dataRow")),
        F.struct(F.lit(UNITS_LABEL).alias("rowId"),
                 week_map("units", value_type).alias("dataRow")))
    label = year_label("year")
    return framed.select(
        F.concat_ws("_", label, "channel", "division", "gender", "category").alias("uniqueKey"),
        "division", "gender", "category", "channel",
        label.alias("year"),
        data_rows.alias("dataRows"),
        F.col("year").alias("year_number"))


def nested_documents(enriched: DataFrame, calendar_weeks: DataFrame,
                     basis: str = "calendar") -> DataFrame:
    """Documents in the specified layout, one row per upper-cased dated series."""
    framed = series_maps(enriched, calendar_weeks, basis, upper=True)
    return nested_from_series(framed).drop("year_number")


def encoded_documents(enriched: DataFrame, calendar_weeks: DataFrame,
                      basis: str = "calendar") -> DataFrame:
    """Documents in the legacy layout, one row per dated series."""
    framed = series_maps(enriched, calendar_weeks, basis, upper=False)

    def labelled(label: str, field: str, value_type: str) -> Column:
        return F.to_json(F.struct(
            F.lit(label).alias("rowId"),
            F.to_json(week_map(field, value_type)).alias("dataRow")))

    return framed.select(
        coded_key().alias("key"),
        "division", "gender", "category", "channel",
        F.col("year").cast("string").alias("datecalendaryear"),
        F.array(labelled(NET_LABEL, "net", "decimal(28,2)"),
                labelled(UNITS_LABEL, "units", "bigint")).alias("dataRows"))


def week_series_json(enriched: DataFrame, calendar_weeks: DataFrame) -> DataFrame:
    """Each series' weekly net sales as one JSON object text (``net_json``)."""
    framed = series_maps(enriched, calendar_weeks, upper=False)
    return framed.select(*SERIES_COLUMNS,
                         F.to_json(week_map("net", "decimal(28,2)")).alias("net_json"))


def labelled_series(enriched: DataFrame, calendar_weeks: DataFrame) -> DataFrame:
    """Each series' two labelled week maps as JSON texts ``{rowId, dataRow}``."""
    framed = series_maps(enriched, calendar_weeks, upper=False)

    def labelled(label: str, field: str, value_type: str) -> Column:
        return F.to_json(F.struct(F.lit(label).alias("rowId"),
                                  F.to_json(week_map(field, value_type)).alias("dataRow")))

    return framed.select(*SERIES_COLUMNS,
                         labelled(NET_LABEL, "net", "decimal(28,2)").alias("net_row"),
                         labelled(UNITS_LABEL, "units", "bigint").alias("units_row"))


def document_totals(documents: DataFrame) -> DataFrame:
    """Per document: sums of its net sales and units maps (for reconciliation)."""
    def map_sum(i: int) -> Column:
        return F.aggregate(F.map_values(F.col("dataRows")[i]["dataRow"]),
                           F.lit(0).cast("decimal(38,2)"), lambda acc, v: acc + v)

    return documents.select("*", map_sum(0).alias("doc_net"), map_sum(1).alias("doc_units"))


def reconcile(enriched: DataFrame, calendar_weeks: DataFrame) -> DataFrame:
    """Per year: sums of dated sales against sums of every document week value.

    A week counted once per day (the classic grid mistake) would make the
    document sums several times larger; ``ok`` is true when both agree.
    Both sides are aggregated to one row per year before they meet.
    """
    dated = enriched.where(F.col("year").isNotNull())
    sales = dated.groupBy("year").agg(
        F.sum("net_sales").alias("sales_net"),
        F.sum("sales_units").cast("bigint").alias("sales_units"))
    docs = document_totals(nested_from_series(series_maps(enriched, calendar_weeks, upper=True)))
    per_year = docs.groupBy(F.col("year_number").alias("year")).agg(
        F.sum("doc_net").cast("decimal(28,2)").alias("doc_net"),
        F.sum("doc_units").cast("decimal(28,2)").alias("doc_units"),
        F.count(F.lit(1)).alias("documents"))
    out = sales.join(per_year, "year", "left")
    zero = F.lit(0).cast("decimal(28,2)")
    ok = ((F.coalesce(F.col("sales_net"), zero) == F.coalesce(F.col("doc_net"), zero))
          & (F.coalesce(F.col("sales_units").cast("decimal(28,2)"), zero)
             == F.coalesce(F.col("doc_units"), zero)))
    return out.select("year", "sales_net", "sales_units", "doc_net", "doc_units",
                      F.coalesce(F.col("documents"), F.lit(0).cast("bigint")).alias("documents"),
                      ok.alias("ok"))
