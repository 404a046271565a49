"""Harmonic packing of token sequences.

Class k holds pieces of at most capacity / k tokens, and a sequence of class k takes exactly k of
them. Every task fills its own sequences without looking at the others', and only the few pieces
that fill none at its end are brought together. Documents may be cut, so each one's end is cut
into pieces that nearly fill the share of their class, which keeps padding small.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesweek.llm.frames import map_batches, saved, small_or_plain
from salesweek.llm.tokens import default_ranks, load_encoding, token_ids
from salesweek.session import new_work_path

#: Tokens of padding that are better than one more cut in a document.
CUT_COST = 8.0
SCHEMA = pa.schema([(name, pa.binary() if name == "ids" else pa.int64()) for name in (
    "doc_id", "start", "length", "ids", "doc_tokens", "kind", "task", "rank", "sequence", "offset")])


@lru_cache
def piece_cuts(capacity: int) -> list[tuple[int, ...]]:
    """For each length below ``capacity``, the pieces that waste least, cuts counted as waste."""
    padding = [0.0, *(capacity / (capacity // n) - n for n in range(1, capacity))]
    shares = {capacity // k for k in range(2, capacity + 1)}
    costs, cuts = [0.0], [()]
    for length in range(1, capacity):
        cost, first = min(((padding[s] + CUT_COST + costs[length - s], s) for s in shares if s < length),
                          default=(float("inf"), 0))
        whole = padding[length] <= cost
        costs.append(padding[length] if whole else cost)
        cuts.append((length,) if whole else (first, *cuts[length - first]))
    return cuts


def fill_sequences(docs: DataFrame, doc_id: str, text: str, capacity: int, end_id: int, ranks_file: str) -> DataFrame:
    """Pieces of every document in the sequences that its task filled, numbered from 0 in each task.

    Pieces left over at the end have no ``sequence``. A task holds at most one unfilled sequence of
    each class in memory.
    """

    def build():
        encoding, cuts = load_encoding(ranks_file), piece_cuts(capacity)
        waiting: dict[int, list[tuple]] = {}
        task, sequences = TaskContext.get().partitionId(), count()

        def placed(kind: int, sequence: int | None) -> list[tuple]:
            pieces = waiting.pop(kind)
            offsets = accumulate((p[2] for p in pieces), initial=0)
            return [(*p, kind, task, rank, sequence, offset) for rank, (p, offset) in enumerate(zip(pieces, offsets))]

        def fill(batch: dict[str, list]) -> dict[str, list]:
            rows = []
            for key, value in zip(batch["id"], batch["text"]) if batch else ():
                ids = token_ids(encoding, value or "", special=True)
                ids.append(end_id)
                total, start = len(ids), 0
                for length in (*[capacity] * (total // capacity), *cuts[total % capacity]):
                    kind = capacity // length
                    pieces = waiting.setdefault(kind, [])
                    pieces.append((key, start, length, ids[start:start + length].tobytes(), total))
                    if len(pieces) == kind:
                        rows += placed(kind, next(sequences))
                    start += length
            if not batch:
                rows = [row for kind in sorted(waiting) for row in placed(kind, None)]
            return dict(zip(SCHEMA.names, map(list, zip(*rows)))) if rows else {n: [] for n in SCHEMA.names}

        return fill

    chosen = docs.select(docs[doc_id].cast("bigint").alias("id"), docs[text].alias("text"))
    return map_batches(chosen, build, SCHEMA, at_end=True)


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Sequence numbers for so many pieces of each class.

    Returns (class, pieces in full sequences, first sequence) and, for the fewer than k pieces
    that each class has left over, (class, rank, sequence). Left-over pieces of all classes share
    sequences, the largest first, each in the first with room for its class's share.
    """
    full, rest, first = [], [], 0
    for kind, count in sorted(counts.items()):
        full.append((kind, count - count % kind, first))
        first += count // kind
    room: list[int] = []
    for kind, count in sorted(counts.items()):
        share, at = capacity // kind, 0
        for rank in range(count - count % kind, count):
            while at < len(room) and room[at] < share:
                at += 1
            if at == len(room):
                room.append(capacity)
            room[at] -= share
            rest.append((kind, rank, first + at))
    return full, rest


def share_sequences(pieces: DataFrame, capacity: int, first: int) -> DataFrame:
    """Left-over ``pieces`` of all tasks in common sequences, numbered from ``first``."""
    spark = pieces.sparkSession
    tasks = pieces.groupBy("kind", "task").agg(F.count("*").alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("kind").orderBy("task")) - F.col("pieces")
    tasks = tasks.withColumn("before", before).drop("pieces")
    # At most one row for each class, of which there are fewer than twice the capacity's root.
    counts = {r["kind"]: r["pieces"] for r in pieces.groupBy("kind").agg(F.count("*").alias("pieces")).collect()}
    full, rest = plan_sequences(counts, capacity)
    full = spark.createDataFrame(full, "kind long, filled long, first long")
    rest = spark.createDataFrame(rest, "kind long, place long, shared long")
    placed = (pieces.join(small_or_plain(tasks), ["kind", "task"]).withColumn("place", F.col("before") + F.col("rank"))
              .join(F.broadcast(full), "kind").join(F.broadcast(rest), ["kind", "place"], "left"))
    sequence = F.coalesce("shared", F.col("first") + F.floor(F.col("place") / F.col("kind"))) + first
    inside = Window.partitionBy("sequence_id").orderBy("kind", "place")
    return placed.withColumn("sequence_id", sequence).withColumn("offset", F.sum("length").over(inside) - F.col("length"))


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 1,
         ranks_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is the ids of its text (null: none) and ``end_id``; each id lies in one piece. In a
    text, ``<|endoftext|>`` is the special token of that name.
    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the document's ids,
    ``ids`` as little-endian unsigned 32-bit numbers in one binary value, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence, without gaps. Repeated rows are packed each;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = fill_sequences(docs, doc_id, text, capacity, end_id, ranks_file or default_ranks())
    # Ids compress well in Parquet; a checkpoint would keep them at full size.
    path = new_work_path(spark, "pieces")
    pieces.write.option("compression", "zstd").parquet(path)
    pieces = spark.read.schema(pieces.schema).parquet(path)
    whole, left = pieces.where("sequence is not null"), pieces.where("sequence is null")
    # One row for each task, which is why the window needs no partitions.
    tasks = saved(whole.groupBy("task").agg((F.max("sequence") + 1).alias("sequences")).select(
        "task", "sequences", (F.sum("sequences").over(Window.orderBy("task")) - F.col("sequences")).alias("before")))
    filled = tasks.agg(F.sum("sequences")).first()[0] or 0
    whole = whole.join(small_or_plain(tasks), "task").withColumn("sequence_id", F.col("before") + F.col("sequence"))
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return whole.select(columns).unionByName(share_sequences(left, capacity, filled).select(columns))
