"""The mix against targets worked out by sharing the excess again and again."""

from collections import Counter

import pytest

from salesweek.llm.mixing import mix_documents, schedule

SCHEMA = "doc_id long, text string, source string, end string"


def rows(sizes):
    return [(n, " w\t" * size, source, "x") for n, (source, size) in enumerate(sizes)]


SIZES = ([("a", 10)] * 40 + [("b", 7)] * 100 + [("c", 1)] * 30 + [(None, 25)] * 8 + [("d", 0)] * 3
         + [("e", n % 13) for n in range(200)])


def targets(sizes):
    total = Counter()
    for source, size in sizes:
        total[source] += size
    names = sorted(s for s in total if s is not None) + [None] * (None in total)
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(names)}
    out, left, free = {}, sum(total.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * total[s]}
        for s in over or free:
            out[s] = 3 * total[s] if over else level * weight[s]
        left -= sum(out[s] for s in over)
        free = free - over if over else set()
    return out


def test_words_taken_meet_the_targets(spark):
    plan = schedule(spark.createDataFrame(rows(SIZES), SCHEMA)).collect()
    taken, expected = Counter(), targets(SIZES)
    for row in plan:
        taken[row["source"]] += row["taken"]
        assert 0 <= row["taken"] <= 3 * row["size"]
        assert row["target"] == pytest.approx(expected[row["source"]])
    assert len(plan) == len(SIZES)
    assert all(abs(taken[s] - t) <= 1 for s, t in expected.items())
    assert [r["finish"] for r in plan] == sorted(r["finish"] for r in plan)


def test_a_queue_served_one_by_one_gives_the_same(spark):
    plan = [r for r in schedule(spark.createDataFrame(rows(SIZES), SCHEMA)).collect() if r["source_size"]]
    ends, passed = [], Counter()
    for _ in range(3):
        for row in sorted(plan, key=lambda r: (r["place"], r["doc_id"])):
            passed[row["source"]] += row["size"]
            ends.append((passed[row["source"]] / row["target"], row["doc_id"], row["size"]))
    served, left = Counter(), sum(size for _, size in SIZES)
    for finish, doc_id, size in sorted(ends):
        if finish > 1 + 1e-9:
            break
        served[doc_id] += size
        left -= size
    # What is left of the budget goes to the one document that each source is being served.
    rest = [(r["source"], r["taken"] - served[r["doc_id"]], r["size"]) for r in plan if r["taken"] != served[r["doc_id"]]]
    assert all(0 < more <= size for _, more, size in rest)
    assert len({source for source, *_ in rest}) == len(rest)
    assert abs(sum(more for _, more, _ in rest) - left) <= 3


def test_reruns_agree_whatever_the_partitions(spark):
    docs = spark.createDataFrame(rows(SIZES), SCHEMA)
    plans = [sorted(map(tuple, schedule(d).select("doc_id", "taken").collect())) for d in (docs, docs.repartition(5))]
    assert plans[0] == plans[1]


def test_rows_alike_count_separately(spark):
    docs = spark.createDataFrame([(1, "a b c", "s", "x")] * 10 + [(2, "a b", "t", "x")] * 10, SCHEMA)
    plan = schedule(docs).collect()
    assert len(plan) == 20
    assert abs(sum(r["taken"] for r in plan) - 50) <= 1


def test_whole_documents_follow_the_schedule(spark):
    docs = spark.createDataFrame(rows(SIZES), SCHEMA)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    words, copies = Counter(), Counter()
    for row in mixed.collect():
        words[row["source"]] += len((row["text"] or "").split())
        copies[row["doc_id"]] += 1
    assert max(copies.values()) <= 3
    for source, target in targets(SIZES).items():
        assert abs(words[source] - target) <= 25
    assert all(copies[n] == 1 for n, (source, size) in enumerate(SIZES) if source == "d")


def test_empty_tables_and_texts(spark):
    assert schedule(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = spark.createDataFrame([(1, None, "s", "x"), (None, "", None, None)], SCHEMA)
    assert [r["taken"] for r in schedule(blank).collect()] == [0, 0]
    assert mix_documents(blank).count() == 2
