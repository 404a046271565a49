"""Near-duplicates by SimHash: fingerprints that differ in few bits are linked.

Pairs meet in the middle. Every fingerprint emits all values within half the allowed distance,
and two fingerprints within the whole distance share at least one of them. Only different
fingerprints are compared, so exact copies cost nothing, however many there are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesweek.llm.components import component_roots
from salesweek.llm.frames import map_batches, saved, small_or_plain, spread_join

SEED = 42
#: Shingles whose bits are counted at once, at 64 bytes each.
_CHUNK = 65_536


def fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash over the runs of ``shingle`` words of ``text``, as a signed number.

    Words stand between ASCII white space, A-Z count as a-z, and repeated shingles count each
    time. A shorter text is one shingle; a text without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count].tolist(), ends[len(words) - count:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _CHUNK):
        part = hashes[at:at + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """(``doc_id``, ``text_hash``, ``print``) of every row; null counts as a text without words."""

    def build():
        return lambda batch: {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                              "print": [fingerprint(t or "", shingle) for t in batch["text"]]}

    chosen = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), F.xxhash64(docs[text]).alias("text_hash"),
                         docs[text].alias("text"))
    return map_batches(chosen, build, pa.schema([(n, pa.int64()) for n in ("doc_id", "text_hash", "print")]))


def ball_masks(radius: int) -> list[int]:
    """Signed 64-bit numbers with at most ``radius`` bits set."""
    masks = (sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the different ``prints`` at most ``distance`` bits apart.

    All fingerprints that share a value lie within half the distance of it, hence within the
    distance of each other. It is enough to link each to the smallest of them, instead of every
    pair; a value is shared by at most as many fingerprints as there are masks.
    """
    if distance % 2:
        raise ValueError("distance must be even: each side covers half of it")
    masks = F.array(*map(F.lit, ball_masks(distance // 2)))
    near = F.explode(F.transform(masks, lambda mask: mask.bitwiseXOR(F.col("print"))))
    shared = (prints.select("print", near.alias("value")).groupBy("value")
              .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1))
    pairs = shared.select(F.explode("prints").alias("a"), F.array_min("prints").alias("b"))
    return pairs.where((F.col("a") != F.col("b"))
                       & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).distinct()


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int, distance: int) -> DataFrame:
    """Fingerprints with ``first``: the (unnamed, id, text hash) that stands for the component."""
    rows = saved(fingerprints(docs, doc_id, text, shingle))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    prints = saved(rows.groupBy("print").agg(F.min(order).alias("first")))
    roots = component_roots(near_links(prints, distance))
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", F.coalesce("root", "print").alias("root"), "first")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    firsts = spread_join(rooted.select("print", "root"), firsts, "root", F.col("print"))
    return spread_join(rows, firsts.select("print", "first"), "print", F.struct("doc_id", "text_hash"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id reachable over links, null only if all of them are. Texts
    without words share fingerprint 0 and are linked like any others. Repeated rows stay.
    """
    return _grouped(docs, doc_id, text, shingle, distance).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                         distance: int = 2) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest id.

    All columns stay. Rows with the same id and text count as one document and share its fate;
    remove exact copies first where one row is to stay.
    """
    rows = _grouped(docs, doc_id, text, shingle, distance)
    here = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    gone = saved(rows.where(here != F.col("first")).select("doc_id", "text_hash").distinct())
    return docs.join(small_or_plain(gone), gone["doc_id"].eqNullSafe(docs[doc_id].cast("bigint"))
                     & (gone["text_hash"] == F.xxhash64(docs[text])), "left_anti")
