"""Hard negatives against a plain search of all rows (vectors are made up for the tests)."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesweek.llm import hard_negatives
from salesweek.llm.hard_negatives import mine_hard_negatives, whole_vectors
from salesweek.llm.vector_tree import VectorTree, tile_order

SCHEMA = "vec_id long, label int, embedding array<float>, id string, windows int"


def plain(rows, every):
    """By the rules, from all scores."""
    out = []
    for a, label, vector in rows:
        if a % every:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, k) for i, k, v in rows if i != a)
        for minus, p, _ in [s for s in scored if s[2] == label][:5]:
            far = [(i, -s) for s, i, k in scored if k != label and 50 * -minus <= 100 * -s <= 95 * -minus][:3]
            out += [(a, p, n, i, -minus, s) for n, (i, s) in enumerate(far, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [30, 4096])
def test_same_as_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = random.Random(block)
    centres = [[rng.gauss(0, 0.2) for _ in range(6)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [round(c + rng.gauss(0, 0.1), 1) for c in rng.choice(centres)]) for i in range(250)]
    rows += [(i, i % 2, [0.5] * 6) for i in range(250, 400)]  # many alike
    table = [(i, k, v, "x", 1) for i, k, v in rows]
    odd = [(None, 1, [1.0], "", 0), (1001, None, [1.0], "", 0), (1002, 1, None, "", 0), (1003, 1, [], "", 0),
           (1004, 1, [1.0, None], "", 0), (1005, 1, [float("nan")], "", 0), (1006, 1, [float("inf")], "", 0), table[0]]
    docs = spark.createDataFrame(table + odd, SCHEMA)
    found = mine_hard_negatives(whole_vectors(docs, "vec_id", "label", "embedding"), F.col("id") % 10 == 0)
    whole = [(i, k, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, k, v in rows]
    assert sorted(map(tuple, found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                          "negative_score").collect())) == plain(whole, 10)


def test_short_vectors_and_empty_tables(spark):
    docs = spark.createDataFrame([(0, 1, [1.0, 1.0], "", 0), (1, 1, [1.0], "", 0), (2, 2, [0.75], "", 0)], SCHEMA)
    vectors = whole_vectors(docs, "vec_id", "label", "embedding")
    found = mine_hard_negatives(vectors, F.col("id") == 0).collect()
    assert [(r["positive_id"], r["negative_id"], r["positive_score"], r["negative_score"]) for r in found] == [(1, 2, 65536, 49152)]
    empty = whole_vectors(docs.limit(0), "vec_id", "label", "embedding")
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0


def test_boxes_leave_out_most_pages():
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.integers(-5, 5, (640, 4)) + 100 * np.eye(4, dtype=int)[n] for n in range(4)]).astype(float)
    vectors = vectors[tile_order(vectors)]
    tree, query = VectorTree(vectors), np.array([10.0, 0.0, 0.0, 0.0])
    opened = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            opened.extend([key] if isinstance(key, slice) else [])
            return super().__getitem__(key)

    tree.vectors = vectors.view(Watched)
    low, high = (bound[0] for bound in tree.intervals(query[None]))
    scores = vectors @ query
    assert (low[0] <= scores[:64].min()) and (scores[:64].max() <= high[0])
    best, = tree.best(query, low, high, np.ones(len(vectors), bool), [(-np.inf, np.inf)], 3, np.arange(len(vectors)))
    order = np.lexsort((np.arange(len(vectors)), -scores))[:3]
    assert best == [(int(scores[i]), int(i)) for i in order]
    assert 0 < len(opened) <= 12  # of 40 pages
