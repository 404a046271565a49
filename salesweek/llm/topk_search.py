"""Exact top-k search by inner product, with a three-phase uniform threshold.

A vector's score is the sum of its partial scores over slices of its dimensions.

1. Every task ranks its vectors by each partial score and reports, for each query, the k-th best
   whole score of a list. The highest report is a safe cutoff: k vectors reach it.
2. The cutoff is broadcast. A vector can only reach it if a partial score reaches the cutoff
   divided by the number of slices, so every task collects just those entries.
3. The entries' remaining partial scores are added, and the exact scores are ranked.

Queries pass through the driver in chunks of fixed size, and no task returns more than k + 1
entries for a query, however many vectors are alike.
"""

from __future__ import annotations

from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesweek.llm.frames import map_batches, saved

#: Queries compared at once; with 1,000 dimensions they take 32 MB.
CHUNK = 4_096
SLICES = 2
#: Scores held at once in a task.
_CELLS = 1 << 21


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all of its components are finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & (F.size(vector) > 0), F.lit(False))


def _partials(vectors: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """Scores (queries x vectors) of each slice of the dimensions."""
    cuts = np.array_split(np.arange(queries.shape[1]), SLICES)
    return [queries[:, c] @ vectors[:, c].T for c in cuts]


def _blocks(batch: dict[str, list], queries: np.ndarray):
    """(ids, vectors) of the batch in blocks of bounded size."""
    step = max(1, _CELLS // len(queries))
    for at in range(0, len(batch["id"]), step):
        yield np.array(batch["id"][at:at + step], np.int64), np.array(batch["vector"][at:at + step], np.float64)


def _cutoffs(vectors: DataFrame, queries, k: int) -> np.ndarray:
    """Phase 1: a score for each query that at least k vectors reach."""

    def build():
        asked = queries.value

        def report(batch: dict[str, list]) -> dict[str, list]:
            best = np.full(len(asked), -np.inf)
            for ids, block in _blocks(batch, asked):
                if len(ids) < k:
                    continue
                parts = _partials(block, asked)
                whole = sum(parts)
                for part in parts:
                    listed = np.argpartition(-part, k - 1, axis=1)[:, :k]
                    best = np.maximum(best, np.take_along_axis(whole, listed, 1).min(axis=1))
            found = np.flatnonzero(best > -np.inf)
            return {"query": found.tolist(), "score": best[found].tolist()}

        return report

    reports = map_batches(vectors, build, pa.schema([("query", pa.int64()), ("score", pa.float64())]))
    cutoffs = np.full(len(queries.value), -np.inf)
    for row in reports.groupBy("query").agg(F.max("score").alias("score")).collect():
        cutoffs[row["query"]] = row["score"]
    return cutoffs


def _entries(vectors: DataFrame, queries, cutoffs, k: int) -> DataFrame:
    """Phases 2 and 3: exact scores of all vectors that can be among the k best, k per batch at most."""

    def build():
        asked, least = queries.value, cutoffs.value

        def collect(batch: dict[str, list]) -> dict[str, list]:
            found = []
            for ids, block in _blocks(batch, asked):
                parts = _partials(block, asked)
                reached = reduce(np.logical_or, (p >= least[:, None] / SLICES for p in parts))
                query, vector = np.nonzero(reached)
                score = sum(p[query, vector] for p in parts)
                keep = score >= least[query]
                found.append((query[keep], ids[vector[keep]], score[keep]))
            query, ids, score = map(np.concatenate, zip(*found))
            order = np.lexsort((ids, -score, query))
            query, ids, score = query[order], ids[order], score[order]
            keep = np.arange(len(query)) - np.searchsorted(query, query) < k
            return {"query": query[keep].tolist(), "vec_id": ids[keep].tolist(),
                    "score": score[keep].astype(np.int64).tolist()}

        return collect

    return map_batches(vectors, build, pa.schema([(n, pa.int64()) for n in ("query", "vec_id", "score")]))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row of ``queries``.

    Both tables have ``id`` and ``vector``, an array of whole numbers; vectors are of one length.
    Each query is itself a row of ``vectors``, and that row is no candidate; another row with the
    same id is. Rows without an id take no part. Ties go to the smaller id, and with fewer
    candidates all are returned. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    Sums below 2^53 are exact.
    """
    context = vectors.sparkSession.sparkContext
    vectors, queries = (rows.where(rows["id"].isNotNull()) for rows in (vectors, queries))
    found = []
    for chunk in batched(queries.toLocalIterator(), CHUNK):
        asked = context.broadcast(np.array([r["vector"] for r in chunk], np.float64))
        cutoffs = context.broadcast(_cutoffs(vectors, asked, k + 1))
        names = vectors.sparkSession.createDataFrame(
            [(n, r["id"]) for n, r in enumerate(chunk)], "query long, query_id long")
        entries = _entries(vectors, asked, cutoffs, k + 1).join(F.broadcast(names), "query")
        same = Window.partitionBy("query", F.col("vec_id") == F.col("query_id")).orderBy(F.desc("score"))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        ranked = (entries.withColumn("nth", F.row_number().over(same))
                  .where((F.col("vec_id") != F.col("query_id")) | (F.col("nth") > 1))
                  .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
        found.append(saved(ranked.select("query_id", "rank", "vec_id", "score")))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionAll, found)
