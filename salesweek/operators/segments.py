"""Segments of stores that sell alike.

A store's profile is the share of its net sales in each category. Segments are found by k-means: every store joins
the nearest centre, and centres move to the mean of their stores, until no store moves.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexer
from pyspark.mllib.clustering import KMeans, KMeansModel
from pyspark.mllib.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesweek.functions.measures import trim_ws
from salesweek.operators.enrich import join_product, typed_measures
from salesweek.session import shared_dir
from salesweek.sources.tables import SalesTables

SEGMENTS = 5
#: A store only moves to a centre nearer by more than this squared distance, so that ties end.
_NEARER = 1e-13
#: Passes of k-means over the vectors at most; what still moves then is left to the passes with exact means.
_PASSES = 2000


def store_profiles(tables: SalesTables) -> DataFrame:
    """``storeid``, ``net_sales``, ``category`` and ``share`` for stores with net sales above zero.

    Categories are trimmed and upper-cased; null, empty and unknown ones form one category.
    """
    products = tables.product.withColumn("category", F.upper(trim_ws("category")))
    sales = join_product(typed_measures(tables.sales), products, ("category",)).where(F.col("storeId").isNotNull())
    sums = sales.groupBy("storeId", F.coalesce("category", F.lit("")).alias("category")).agg(
        F.coalesce(F.sum("net_sales"), F.lit(0)).cast("decimal(28,2)").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("storeId")).cast("decimal(28,2)")
    # Whole cents make equal shares equal numbers.
    share = (F.col("amount") * 100).cast("double") / (F.col("net_sales") * 100).cast("double")
    rows = sums.withColumn("net_sales", total).where("net_sales > 0").withColumn("share", share)
    known = tables.store.select(F.col("storeid").alias("known"))
    return rows.join(known, rows["storeId"] == known["known"], "left_semi").select(
        F.col("storeId").alias("storeid"), "net_sales", "category", "share")


def _first_segments(profiles: DataFrame, segments: int) -> list[str]:
    """The stores with the highest sales among those with different profiles, one for each segment."""
    profile = F.array_sort(F.collect_list(F.when(F.col("share") != 0, F.struct("category", "share"))))
    stores = profiles.groupBy("storeid", "net_sales").agg(profile.alias("profile"))
    seeds = stores.groupBy("profile").agg(F.max(F.struct("net_sales", "storeid")).alias("seed"))
    return [r["seed"]["storeid"] for r in seeds.orderBy(F.desc("seed")).limit(segments).collect()]


def _squares(profiles: DataFrame, assigned: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """``storeid``, ``net_sales`` and ``squares``: squared distances to the mean profile of each segment."""

    def mean(n: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("segment") == n, F.col("share"))), F.lit(0.0)) / sizes[n]

    centres = profiles.join(assigned.select("storeid", "segment"), "storeid").groupBy("category").agg(
        *[mean(n).alias(f"c{n}") for n in sizes]).checkpoint()
    norms = centres.agg(*[F.sum(F.col(f"c{n}") ** 2) for n in sizes]).first()
    share = F.col("share")
    squares = [F.greatest(F.lit(0.0), F.sum(share * (share - 2 * F.coalesce(f"c{n}", F.lit(0.0)))) + norms[n])
               for n in sizes]
    return profiles.join(centres, "category", "left").groupBy("storeid", "net_sales").agg(
        F.array(*squares).alias("squares"))


def _settled(profiles: DataFrame, seeds: list[str]) -> DataFrame:
    """``storeid``, ``segment`` and ``distance`` after k-means from the profiles of ``seeds``.

    Spark's k-means keeps the profiles in memory as vectors, so a pass over them is one short job.
    Only the centres, with a number for each category, pass through the driver.
    """
    places = StringIndexer(inputCol="category", outputCol="place").fit(profiles)
    width = len(places.labels)
    shares = F.map_from_entries(F.collect_list(F.struct(F.col("place").cast("int"), "share")))
    stores = places.transform(profiles).groupBy("storeid").agg(shares.alias("shares"))
    vectors = stores.rdd.map(lambda r: (r["storeid"], Vectors.sparse(width, r["shares"]))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = vectors.filter(lambda r: r[0] in seeds).collectAsMap()
        model = KMeans.train(vectors.values(), len(seeds), maxIterations=_PASSES, epsilon=1e-12,
                             initialModel=KMeansModel([first[s] for s in seeds]))

        def nearest(row: tuple) -> tuple:
            segment = int(model.predict(row[1]))
            return row[0], segment, float(row[1].squared_distance(model.centers[segment])) ** 0.5

        return profiles.sparkSession.createDataFrame(
            vectors.map(nearest), "storeid string, segment int, distance double").checkpoint()
    finally:
        vectors.unpersist()


def _sizes(assigned: DataFrame) -> dict[int, int]:
    return {r["segment"]: r["count"] for r in assigned.groupBy("segment").count().orderBy("segment").collect()}


def segment_stores(tables: SalesTables, segments: int = SEGMENTS) -> DataFrame:
    """``storeid``, ``segment`` (from 1), ``distance`` to the segment's centre, and ``net_sales``.

    There are fewer segments only if fewer profiles differ, and none is empty. No store is nearer
    to another segment's centre than to its own: after k-means has settled, further passes compare
    every store with the exact means until none moves.
    """
    shared_dir(tables.sales.sparkSession)
    profiles = store_profiles(tables).checkpoint()
    seeds = _first_segments(profiles, segments)
    if not seeds:
        return profiles.select("storeid", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"), "net_sales")
    assigned = _settled(profiles, seeds)
    while True:
        sizes = _sizes(assigned)
        empty = [n for n in range(len(seeds)) if n not in sizes]
        if empty:
            assigned = _refilled(assigned, empty)
            sizes = _sizes(assigned)
        found = _squares(profiles, assigned, sizes).join(assigned.select("storeid", "segment"), "storeid", "left")
        least, own = F.array_min("squares"), F.get("squares", F.col("segment"))
        stays = F.coalesce(own <= least + _NEARER, F.lit(False))
        nearest = (F.array_position("squares", least) - 1).cast("int")
        assigned = found.select(
            "storeid", "net_sales", (~stays).alias("moves"), F.when(stays, F.col("segment")).otherwise(nearest).alias("segment"),
            F.sqrt(F.when(stays, own).otherwise(least)).alias("distance")).checkpoint()
        if assigned.where("moves").isEmpty():
            return assigned.select("storeid", (F.col("segment") + 1).alias("segment"), "distance", "net_sales")


def _refilled(assigned: DataFrame, empty: list[int]) -> DataFrame:
    """``assigned`` with the stores farthest from their centres in the segments that lost all theirs."""
    segment = F.col("segment")
    for row, number in zip(assigned.orderBy(F.desc("distance"), "storeid").limit(len(empty)).collect(), empty):
        segment = F.when(F.col("storeid") == row["storeid"], number).otherwise(segment)
    return assigned.withColumn("segment", segment)
