"""Incremental extract: upsert the documents of every series new sales touch.

Each run takes the sales loaded after the last committed mark and at most
the run's cutoff.  Only those rows are read and summed; the running weekly
totals of the series they touch are updated and those series' documents
are rebuilt whole and upserted.  Untouched documents stay.

Layout below the output folder, every part keyed by the run number:

* ``totals/run=<n>``    new weekly totals of the (series, week) pairs run n touched;
* ``documents/run=<n>`` the rebuilt documents of the series run n touched;
* ``marks/run=<n>``     one row with the run's cutoff: the commit, written last.

Every ``snapshot_every``-th run writes the full current totals and
documents instead of only the touched ones and flags its mark as a
snapshot; readers start from the latest committed snapshot, so what a run
reads stays bounded however long the job has been running.

A run that stops part-way leaves no mark; the next run takes the same run
number, overwrites the partial output and commits.  Readers ignore runs
without a mark, so no row is lost or counted twice.  The current table is
the latest document of each series over committed runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesweek.operators.calendar import assert_calendar_valid, complete_calendar
from salesweek.operators.documents import nested_from_series, upper_attributes
from salesweek.operators.enrich import SERIES_COLUMNS, WEEKLY_KEY, enrich
from salesweek.operators.weekly import series_weeks, weekly_totals, with_year_weeks
from salesweek.sources.tables import SalesTables, read_parquet_if_exists

RUN = "run"
DOCUMENT_KEY = ("division", "gender", "category", "channel", "year_key")
DOCUMENT_COLUMNS = ("uniqueKey", "division", "gender", "category", "channel", "year", "dataRows")


def _part(output: str, name: str) -> str:
    return f"{output.rstrip('/')}/{name}"


def last_commit(spark: SparkSession, output: str) -> tuple[int, int | None, int]:
    """(last committed run, its mark in microseconds since 1970, last committed snapshot run); (-1, None, 0) at first."""
    marks = read_parquet_if_exists(spark, _part(output, "marks"))
    if marks is None:
        return -1, None, 0
    row = marks.agg(F.max(RUN).alias("run"), F.max(F.unix_micros("mark")).alias("mark"),
                    F.max(F.when(F.col("snapshot"), F.col(RUN))).alias("snap")).first()
    if row["run"] is None:
        return -1, None, 0
    return int(row["run"]), row["mark"], int(row["snap"] or 0)


def _latest(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != RUN]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(RUN)).alias("v"))
            .select(*keys, *[f"v.{c}" for c in values]))


def _committed(spark: SparkSession, output: str, name: str, upto: int,
               since: int = 0) -> DataFrame | None:
    rows = read_parquet_if_exists(spark, _part(output, name))
    return None if rows is None else rows.where(F.col(RUN).between(since, upto))


def _null_safe(left: str, right: str, cols) -> list:
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]


def _add(a: str, b: str):
    both_null = F.col(a).isNull() & F.col(b).isNull()
    return F.when(~both_null, F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0)))


def run_increment(spark: SparkSession, tables: SalesTables, output: str, cutoff: dt.datetime,
                  commit: bool = True, snapshot_every: int = 30) -> int | None:
    """Run once up to ``cutoff``; returns the committed run number, or None with no new rows.

    ``commit=False`` stops before the mark is written (as a failed run would).
    """
    assert_calendar_valid(tables.calendar)
    previous, mark, snapshot_run = last_commit(spark, output)
    run = previous + 1
    snapshot = run > 0 and run % snapshot_every == 0
    new_rows = tables.sales.where(F.col("loadTs") <= F.lit(cutoff))
    if mark is not None:
        new_rows = new_rows.where(F.col("loadTs") > F.timestamp_micros(F.lit(mark)))
    cal = complete_calendar(tables.calendar, strict=True)
    fresh = SalesTables(sales=new_rows, calendar=tables.calendar, product=tables.product,
                        store=tables.store)
    enriched = enrich(fresh, calendar_weeks=cal).where(F.col("year").isNotNull())
    delta = weekly_totals(upper_attributes(enriched))
    if delta.limit(1).count() == 0:
        return None

    earlier_rows = _committed(spark, output, "totals", previous, snapshot_run)
    if earlier_rows is None:
        merged = delta
        earlier = None
    else:
        earlier = _latest(earlier_rows, WEEKLY_KEY)
        joined = delta.alias("d").join(earlier.alias("e"), _null_safe("d", "e", WEEKLY_KEY),
                                       "left")
        merged = joined.select(
            *[F.col(f"d.{c}").alias(c) for c in WEEKLY_KEY],
            _add("d.weekly_sales", "e.weekly_sales").cast("decimal(28,2)").alias("weekly_sales"),
            _add("d.weekly_units", "e.weekly_units").cast("bigint").alias("weekly_units"))
    if snapshot and earlier is not None:
        # Carry every untouched key forward so this run holds the whole state.
        untouched = earlier.alias("e").join(merged.select(*WEEKLY_KEY).alias("m"),
                                            _null_safe("e", "m", WEEKLY_KEY), "left_anti")
        merged = untouched.select(*merged.columns).unionByName(merged)
    totals_path = f"{_part(output, 'totals')}/{RUN}={run}"
    merged.write.mode("overwrite").parquet(totals_path)
    written = spark.read.parquet(totals_path)

    current = written
    if earlier is not None and not snapshot:
        touched = written.select(*SERIES_COLUMNS).distinct().alias("t")
        kept = (earlier.alias("e").join(touched, _null_safe("e", "t", SERIES_COLUMNS), "left_semi")
                .alias("e").join(written.select(*WEEKLY_KEY).alias("w"),
                                 _null_safe("e", "w", WEEKLY_KEY), "left_anti"))
        current = kept.unionByName(written)
    framed = with_year_weeks(series_weeks(current), cal)
    documents = nested_from_series(framed).withColumnRenamed("year_number", "year_key")
    documents.write.mode("overwrite").parquet(f"{_part(output, 'documents')}/{RUN}={run}")
    if commit:
        (spark.createDataFrame([(run, cutoff, snapshot)],
                               f"{RUN} int, mark timestamp, snapshot boolean")
         .write.mode("overwrite").parquet(f"{_part(output, 'marks')}/{RUN}={run}"))
    return run


def read_upserted(spark: SparkSession, output: str) -> DataFrame:
    """The current documents: latest committed version of each series."""
    run, _, snapshot_run = last_commit(spark, output)
    rows = _committed(spark, output, "documents", run, snapshot_run)
    if rows is None:
        raise ValueError(f"no committed run below {output}")
    return _latest(rows, DOCUMENT_KEY).select(*DOCUMENT_COLUMNS)
