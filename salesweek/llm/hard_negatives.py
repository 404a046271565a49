"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

All rows are packed into blocks of neighbours, each with its own R-tree; the anchors are cut into
groups of bounded size. Every group meets every block, in the cluster and not in the Spark driver,
and a block's tree is searched only where its boxes allow a score that is still wanted. Two rounds
follow each other: the first finds the positives, whose scores are the windows of the second.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesweek.llm.frames import map_batches, saved
from salesweek.llm.vector_tree import VectorTree, tile_order

#: Rows of a block and anchors of a group, about.
BLOCK, GROUP = 4_096, 256
_BLOCKS = pa.schema([("part", pa.int64()), ("rows", pa.int64()), ("ids", pa.binary()), ("labels", pa.binary()),
                     ("vectors", pa.binary())])
_FOUND = pa.schema([(n, pa.int64()) for n in ("anchor_id", "window", "row_id", "score")])


def whole_vectors(rows: DataFrame, row_id: str, label: str, vector: str, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector`` with every component as the whole number below ``scale`` times it.

    Rows with a null id, label or vector, an empty vector, or a null or non-finite component are left
    out. Of rows with the same id the first by label and vector stays. Shorter vectors end in zeros.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = rows.select(rows[f"`{row_id}`"].cast("bigint").alias("id"), rows[f"`{label}`"].cast("bigint").alias("label"),
                         rows[f"`{vector}`"].cast("array<double>").alias("vector"))
    chosen = chosen.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & usable)
    whole = F.transform("vector", lambda x: F.floor(scale * x))
    once = chosen.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row")).select("id", "row.*")
    longest = chosen.agg(F.max(F.size("vector"))).first()[0] or 0
    return once.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), longest - F.size("vector"))))


def _packed(rows: DataFrame, parts: int) -> DataFrame:
    """Blocks of rows that share labels and lie close together, dealt to ``parts`` numbers."""
    near = rows.select("id", "label", "vector", F.col("vector")[0].alias("x")).repartitionByRange(parts, "label", "x", "id")

    def build():
        number = TaskContext.get().partitionId() % parts

        def pack(batch: dict[str, list]) -> dict[str, list]:
            out: dict[str, list] = {name: [] for name in _BLOCKS.names}
            for at in range(0, len(batch["id"]), BLOCK):
                part = slice(at, at + BLOCK)
                ids, labels = (np.array(batch[n][part], np.int64) for n in ("id", "label"))
                vectors = np.array(batch["vector"][part], np.float64)
                order = np.concatenate([of[tile_order(vectors[of])] for of in (
                    np.flatnonzero(labels == label) for label in np.unique(labels))])
                out["part"].append(number)
                out["rows"].append(len(ids))
                for name, values in (("ids", ids), ("labels", labels), ("vectors", vectors)):
                    out[name].append(values[order].tobytes())
            return out

        return pack

    return map_batches(near, build, _BLOCKS)


def _search(anchors: DataFrame, blocks: DataFrame, parts: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows in each window of each anchor: ``anchor_id``, ``window``, ``row_id``, ``score``.

    ``anchors`` has ``id``, ``label``, ``vector`` and ``windows``, an array of (``low``, ``high``).
    """
    groups = max(1, -(-anchors.count() // GROUP))
    # Ids are unique and dealt by hash, so that no group is much larger than the others.
    grouped = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")).agg(
        F.collect_list(F.struct("id", "label", "vector", "windows")).alias("anchors"))
    everywhere = grouped.select("anchors", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"))
    # Explicit widths keep adaptive execution from merging these few but costly rows into one task.
    pairs = blocks.repartition(parts, "part").join(everywhere.repartition(parts, "part"), "part")

    def build():
        def search(batch: dict[str, list]) -> dict[str, list]:
            out = []
            for rows, ids, labels, vectors, group in zip(*(batch[n] for n in ("rows", "ids", "labels", "vectors", "anchors"))):
                ids, labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
                tree = VectorTree(np.frombuffer(vectors, np.float64).reshape(rows, -1))
                queries = np.array([a["vector"] for a in group], np.float64)
                for anchor, query, low, high in zip(group, queries, *tree.intervals(queries)):
                    usable = ((labels == anchor["label"]) == same_label) & (ids != anchor["id"])
                    if usable.any():
                        windows = [(w["low"], w["high"]) for w in anchor["windows"]]
                        found = tree.best(query, low, high, usable, windows, k, ids)
                        out += [(anchor["id"], n, row, score) for n, best in enumerate(found) for score, row in best]
            return dict(zip(_FOUND.names, zip(*out))) if out else {n: [] for n in _FOUND.names}

        return search

    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    return (map_batches(pairs.select("rows", "ids", "labels", "vectors", "anchors"), build, _FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def mine_hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives for each row of ``rows`` (``id``, ``label``, ``vector`` as ``whole_vectors`` gives them) that is an ``anchor``.

    A score is the inner product with the anchor; higher scores come first, ties by smaller id. An
    anchor's positives are its best other rows of the same label. For each, the best rows of other
    labels are returned whose score lies within ``window``, in percent of the positive's score. With
    fewer rows than asked for, all are returned; a positive score below zero has an empty window.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. Sums below 2^53 are exact.
    """
    rows = saved(rows)
    parts = max(1, -(-rows.count() // BLOCK))
    blocks = saved(_packed(rows, parts))
    anchors = rows.where(anchor)
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = saved(_search(anchors.withColumn("windows", everything), blocks, parts, positives, True))
    # Whole scores within the percentages of a whole number; at most one window for each positive.
    low = F.ceil(F.col("score") * window[0] / F.lit(100)).cast("double").alias("low")
    high = F.floor(F.col("score") * window[1] / F.lit(100)).cast("double").alias("high")
    windows = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", low, high))).alias("found"))
    wanted = anchors.join(windows, anchors["id"] == windows["anchor_id"]).select(
        "id", "label", "vector", F.transform("found", lambda w: F.struct(w["low"], w["high"])).alias("windows"))
    far = _search(wanted, blocks, parts, negatives, False)
    positive = near.select("anchor_id", (F.col("rank") - 1).cast("bigint").alias("window"), F.col("row_id").alias("positive_id"),
                           F.col("score").alias("positive_score"))
    return far.join(positive, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
