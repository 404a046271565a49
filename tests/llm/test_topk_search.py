"""Exact search against brute force, with ties, repeated rows and unusable vectors."""

import random

import pytest
from pyspark.sql import functions as F

from salesweek.llm import topk_search
from salesweek.llm.topk_search import top_k, usable

SCHEMA = "id long, vector array<long>"


def slow(rows, queries, k):
    out = []
    for q, vector in queries:
        others = list(rows)
        others.remove((q, vector))
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in others)[:k]
        out += [(q, n + 1, i, -score) for n, (score, i) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("chunk", [7, 4096])
def test_equals_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(topk_search, "CHUNK", chunk)
    rng = random.Random(2)
    rows = [(n, [rng.randrange(-9, 9) for _ in range(5)]) for n in range(300)]
    rows += [(1000 + n, [3, 3, 3, 3, 3]) for n in range(200)] + [(10, [1, 0, 0, 0, 0]), (10, [1, 0, 0, 0, 0]), (20, [0] * 5)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = top_k(vectors, vectors.where("id % 10 = 0"), 5)
    assert sorted(tuple(r) for r in found.collect()) == slow(rows, [r for r in rows if r[0] % 10 == 0], 5)


def test_few_or_no_candidates(spark):
    one = spark.createDataFrame([(0, [1, 2])], SCHEMA)
    assert top_k(one, one).count() == 0
    assert top_k(one.limit(0), one.limit(0)).count() == 0
    three = spark.createDataFrame([(0, [1, 2]), (1, [1, 1]), (2, [0, -1])], SCHEMA)
    assert [tuple(r) for r in top_k(three, three.where("id = 0")).orderBy("rank").collect()] == [(0, 1, 1, 3), (0, 2, 2, -2)]


def test_rows_without_an_id_take_no_part(spark):
    rows = spark.createDataFrame([(0, [1, 2]), (None, [9, 9]), (2, [0, -1])], SCHEMA)
    assert [tuple(r) for r in top_k(rows, rows.where("id is null or id = 0")).collect()] == [(0, 1, 2, -2)]


def test_usable(spark):
    rows = [([1.0, 2.0],), ([1.0, None],), (None,), ([float("nan")],), ([float("-inf")],), ([],)]
    found = spark.createDataFrame(rows, "v array<double>").select(usable(F.col("v"))).collect()
    assert [r[0] for r in found] == [True, False, False, False, False, False]
