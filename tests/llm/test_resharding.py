"""Resharding: balance, gapless slots and the least movement."""

import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

from salesweek.llm.queries import reshard_documents
from salesweek.llm.resharding import least_moves, place_blocks, reshard, rewrite_changed
from salesweek.session import shared_dir

SCHEMA = "file string, position long, size long, block string"


def shards(counts, seed=1):
    rng = random.Random(seed)
    return [(f"f{f}", n, rng.randrange(1, 400), "x") for f, count in enumerate(counts) for n in range(count)]


def test_flow_moves_only_what_does_not_fit():
    flow = least_moves({"a": 10, "b": 2, "c": 6}, {"a": 0, "b": 1}, [6.0, 6.0, 6.0])
    assert sum(flow.values()) == 18
    assert flow["a", 0] == 6 and flow["b", 1] == 2
    assert sum(v for (_, new), v in flow.items() if new == 2) == 6


def test_flow_equals_the_cheapest_of_all():
    rng = random.Random(3)
    for _ in range(20):
        sizes = [rng.randrange(5) for _ in range(3)]
        room = -(-sum(sizes) // 3)
        ways = [[(a, b, size - a - b) for a in range(size + 1) for b in range(size + 1 - a)] for size in sizes]
        least = min(sum(sizes) - sum(way[n] for n, way in enumerate(flow))
                    for flow in product(*ways) if max(map(sum, zip(*flow))) <= room)
        found = least_moves(dict(enumerate(sizes)), {n: n for n in range(3)}, [room] * 3)
        assert sum(found.values()) == sum(sizes)
        assert sum(sent for (old, new), sent in found.items() if old != new) == least


def test_near_equal_bytes_and_few_moves(spark):
    rows = shards([900, 300, 600, 10])
    placed = reshard(spark.createDataFrame(rows, SCHEMA), 6, "file", "position", "size").collect()
    assert len(placed) == len(rows)
    size, slots, moved, before = Counter(), defaultdict(list), 0, Counter()
    for r in placed:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        before[r["file"]] += r["size"]
        moved += r["size"] * (r["file"] != f"f{r['shard']}")
    assert max(size.values()) - min(size.values()) <= 400
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(before.values()) / 6
    assert moved <= sum(max(0, b - mean) for b in before.values()) + 6 * 400


def test_the_largest_of_many_old_shards_stay():
    sizes = {f"f{n:02}": 10 if n < 4 else 100 for n in range(20)}
    blocks = [(old, block, 1, 1) for old, size in sizes.items() for block in range(size)]
    moved = Counter()
    for old, _, new, _ in place_blocks(blocks, 16):
        moved[old] += new != int(old[1:]) - 4
    assert sum(moved.values()) <= 40 + 16


def test_only_changed_shards_are_written(spark, scratch_dir):
    rows = [("f0", n, 10, "x") for n in range(30)] + [("f1", n, 10, "x") for n in range(50)] + [
        ("f2", n, 10, "x") for n in range(10)]
    placed = reshard(spark.createDataFrame(rows, SCHEMA), 3, "file", "position", "size")
    changed = {r["shard"] for r in rewrite_changed(placed, "file", f"{scratch_dir}/new").collect()}
    assert changed == {1, 2}
    assert spark.read.parquet(f"{scratch_dir}/new").count() == 60


def test_documents_are_written_to_their_new_shards(spark, scratch_dir):
    docs = spark.range(300).selectExpr("id AS doc_id", "repeat('word ', int(id % 7)) AS text", "'web' AS source")
    docs.coalesce(1).write.parquet(f"{scratch_dir}/documents.parquet")
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.glob("shards-*"))
    rows = reshard_documents(spark, scratch_dir).collect()
    [new] = set(folder.glob("shards-*")) - before
    written = spark.read.parquet(str(new))
    assert sorted((r["doc_id"], r["shard"], r["slot"]) for r in rows) == sorted(
        tuple(r) for r in written.select("doc_id", "shard", "slot").collect())
    assert sorted(map(tuple, written.select(docs.columns).collect())) == sorted(map(tuple, docs.collect()))


def test_empty_table(spark):
    assert reshard(spark.createDataFrame([], SCHEMA), 4, "file", "position", "size").count() == 0


def test_columns_named_like_helpers(spark, scratch_dir):
    names = ["size", "file", "position", "shard", "slot", "from", "block", "first", "bytes", "rows", "old", "one", "law", "a.b"]
    docs = spark.range(100).selectExpr("id AS doc_id", "repeat('word ', int(id % 7)) AS text", *[f"'x' AS `{n}`" for n in names])
    docs.repartition(20).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = reshard_documents(spark, scratch_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(100)) and {r["size"] for r in rows} == {1 + 5 * n for n in range(7)}
