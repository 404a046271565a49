"""Resharding that moves the fewest bytes.

Old shards are sources, new shards are sinks with given capacities, and a byte costs 1 to move and
0 to stay. In that network a minimum-cost flow first fills every arc from a shard to itself; all
other arcs cost the same, so any way to send the surpluses to the free capacities is as cheap.
Blocks of consecutive rows then realise the flow.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heapreplace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesweek.llm.frames import spare_name

#: Blocks are at most so many, and one more for each old shard.
MOST_BLOCKS = 65_536


def least_moves(sizes: dict[str, int], kept_as: dict[str, int], capacities: list[float]) -> dict[tuple[str, int], float]:
    """Bytes to send from each old to each new shard. ``kept_as``: the new shard that an old one becomes."""
    flow, free, surplus = {}, list(capacities), {}
    for old, size in sizes.items():
        new = kept_as.get(old)
        stay = min(size, free[new]) if new is not None else 0
        if stay:
            flow[old, new] = stay
            free[new] -= stay
        surplus[old] = size - stay
    sinks = [n for n, room in enumerate(free) if room > 0]
    for old, left in surplus.items():
        while left > 0 and sinks:
            new = sinks[-1]
            sent = min(left, free[new])
            flow[old, new] = flow.get((old, new), 0) + sent
            left, free[new] = left - sent, free[new] - sent
            if free[new] <= 0:
                sinks.pop()
    return flow


def place_blocks(blocks: list[tuple[str, int, int, int]], shards: int) -> list[tuple[str, int, int, int]]:
    """(old shard, block, new shard, first slot) for blocks (old shard, block, bytes, rows).

    New shards have equal capacities. The largest old shards stay as the new ones, as that saves
    most bytes. Each old shard's blocks go, largest first, to the transfer with the most bytes
    still to send.
    """
    sizes: dict[str, int] = defaultdict(int)
    by_shard = defaultdict(list)
    for old, block, size, rows in blocks:
        sizes[old] += size
        by_shard[old].append((size, block, rows))
    olds = sorted(sizes)
    stay = sorted(sorted(olds, key=lambda o: -sizes[o])[:shards])
    flow = least_moves({o: sizes[o] for o in olds}, {o: n for n, o in enumerate(stay)},
                       [sum(sizes.values()) / shards] * shards)
    transfers = defaultdict(list)
    for (old, new), size in flow.items():
        transfers[old].append((-size, new))
    owed = [0.0] * shards  # what earlier old shards sent too little of
    placed = {}
    for old in olds:
        heap = [(left - owed[new], new) for left, new in transfers[old]] or [(0.0, 0)]
        heapify(heap)
        for size, block, rows in sorted(by_shard[old], key=lambda b: (-b[0], b[1])):
            left, new = heap[0]
            heapreplace(heap, (left + size, new))
            placed[old, block] = new, rows
        for left, new in heap:
            owed[new] = -left
    out, filled = [], [0] * shards
    for (old, block), (new, rows) in sorted(placed.items()):
        out.append((old, block, new, filled[new]))
        filled[new] += rows
    return out


def reshard(rows: DataFrame, shards: int, old: str, position: str, size: str, shard: str = "shard",
            slot: str = "slot") -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (without gaps in each shard), near equal in bytes.

    ``old`` names a row's present shard, such as its file; ``position`` counts its rows from 0
    without gaps, and ``size`` is the row's bytes. Only sums per block reach the driver, so the
    rows themselves are neither shuffled nor collected. Other columns stay, whatever their names;
    ``shard`` and ``slot`` must be new ones.
    """
    per_block = max(1, -(-rows.count() // MOST_BLOCKS))
    block = F.floor(F.col(position) / per_block)
    blocks = rows.select(F.col(old).alias("from"), block.alias("block"), F.col(size).alias("size")).groupBy("from", "block").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    came, number, first = (spare_name(rows, name) for name in ("from", "block", "first"))
    placed = rows.sparkSession.createDataFrame(
        place_blocks([tuple(r) for r in blocks.collect()], shards),
        f"`{came}` string, `{number}` long, `{shard}` int, `{first}` long")
    return rows.join(F.broadcast(placed), (F.col(old) == F.col(came)) & (block == F.col(number))).withColumn(
        slot, F.col(first) + F.col(position) % per_block).drop(came, number, first)


def rewrite_changed(placed: DataFrame, old: str, folder: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Write the new shards whose rows change, one sub-folder each, and return their numbers as ``shard``.

    A shard that is exactly one old shard in its old order keeps its file and is not rewritten.
    """
    places = placed.select(F.col(shard).alias("shard"), F.col(old).alias("old"))
    kept = (places.groupBy("shard").agg(F.count_distinct("old").alias("olds"), F.first("old").alias("one"))
            .join(places.groupBy(F.col("old").alias("one")).agg(F.count_distinct("shard").alias("news")), "one")
            .where("olds = 1 and news = 1").select(F.col("shard").alias(shard)))
    changed = placed.join(F.broadcast(kept), shard, "left_anti")
    runs = changed.repartitionByRange(shard, slot).sortWithinPartitions(shard, slot)
    runs.write.partitionBy(shard).parquet(folder)
    return changed.select(shard).distinct()
