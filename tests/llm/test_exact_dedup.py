"""Exact copies against a plain grouping of the same rows."""

import hashlib
import re
from collections import defaultdict

from salesweek.llm import exact_dedup
from salesweek.llm.exact_dedup import drop_copies, find_suspects, label_copies

SCHEMA = "doc_id long, text string, digest string"
ROWS = [(5, "a  b", "x"), (3, "a\t\nb", None), (9, "a b", "y"), (4, " a b", "x"), (1, None, "x"), (2, "", None),
        (7, "c", "x"), (7, "c", "x"), (8, "c", "z"), (None, "c", "x"), (None, "d", "x"), (6, "é\u00a0e", "x"),
        (10, "w " * 40_000, "x"), (11, "w\n" * 40_000, "x")] + [(100 + n, "many", "x") for n in range(300)]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(doc_id)
    out = []
    for digest, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        first = ids.index(keep)
        out += [(i, keep, len(ids), n == first, digest) for n, i in enumerate(ids)]
    return out


def test_labels_equal_a_plain_grouping(spark):
    found = [tuple(r) for r in label_copies(spark.createDataFrame(ROWS, SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted(expected(ROWS), key=str)


def test_one_row_of_each_group_stays_with_all_columns(spark):
    kept = drop_copies(spark.createDataFrame(ROWS, SCHEMA))
    assert kept.columns == ["doc_id", "text", "digest"]
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted(
        (i for i, _, _, first, _ in expected(ROWS) if first), key=str)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert label_copies(empty).count() == 0
    assert drop_copies(empty).count() == 0


def test_filters_stay_useful_beyond_one_range(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MOST_BITS", 1 << 15)
    docs = spark.range(5_000).selectExpr("id AS doc_id", "concat('text ', if(id < 4000, id, id % 500)) AS text")
    assert len(exact_dedup.digest_ranges(5_000)) == 5
    suspects = find_suspects(docs, "doc_id", "text").where("suspect").count()
    # 500 texts occur three times; few of the other 3,500 share a slot by chance.
    assert 1_500 <= suspects < 1_500 + 3_500 * 0.06
    assert label_copies(docs).where("kept").count() == drop_copies(docs).count() == 4_000
    assert label_copies(docs).where("group_size = 3").count() == 1_500
