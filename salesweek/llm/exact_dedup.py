"""Exact deduplication: Bloom filters of repeated texts decide which rows have to shuffle.

Digests are cut into ranges small enough for a filter of fixed size. For each range, the first pass
counts how often each slot of a bit array is hit by a digest and sets the bits of slots hit more than
once. The second pass sends only rows whose bit is set to an exact comparison of digests; a row whose
bit is clear has no equal and passes straight through. A filter never misses a repeat, and as no range
outgrows its filter, the share of rows compared needlessly stays the same at any size.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesweek.llm.frames import quoted, saved, spare_name, spread_join
from salesweek.session import new_work_path

#: 2^28 bits are 32 MB, broadcast to every executor for one range of digests at a time.
MOST_BITS = 1 << 28
BITS_PER_ROW = 32
#: Bits that ``bitmap_construct_agg`` keeps in one bitmap.
_BLOCK = 32_768


def one_spaced(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty text."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.coalesce(F.regexp_replace(text, "  +", " "), F.lit(""))


def text_digest(text: Column) -> Column:
    """SHA-256 of the one-spaced text in UTF-8, as lowercase hexadecimal digits."""
    return F.sha2(one_spaced(text).cast("binary"), 256)


def _slot(digest: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(bits))


def bit_filter(slots: DataFrame) -> DataFrame:
    """Bitmaps (``block``, ``bitmap``) with the bit of every ``slot`` set."""
    return slots.groupBy(F.expr(f"slot div {_BLOCK}").alias("block")).agg(
        F.bitmap_construct_agg(F.col("slot") % _BLOCK).alias("bitmap"))


def repeat_filter(digests: DataFrame, digest: str, bits: int) -> DataFrame:
    """Filter of the slots that more than one row of ``digests`` hits."""
    return bit_filter(digests.groupBy(_slot(F.col(digest), bits).alias("slot")).count().where("count > 1"))


def filter_bits(rows: int) -> int:
    """Size of the filter for so many rows: a power of two, at most ``MOST_BITS``."""
    return min(MOST_BITS, max(_BLOCK, 1 << (BITS_PER_ROW * rows).bit_length()))


def digest_ranges(rows: int) -> list[tuple[str, str]]:
    """Equal ranges (from, below) of hexadecimal digests, each with few enough of ``rows`` for one filter."""
    count = max(1, -(-rows * BITS_PER_ROW // MOST_BITS))
    return list(pairwise([f"{n * 16**8 // count:08x}" for n in range(count)] + ["g"]))


def _hit(rows: DataFrame, digest: str, repeats: DataFrame, bits: int) -> Column:
    slot = _slot(rows[digest], bits)
    position = slot % _BLOCK
    byte = F.conv(F.hex(repeats["bitmap"].substr((position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.pow(F.lit(2), position % 8).cast("int")
    return (repeats["block"] == F.floor(slot / _BLOCK)) & (byte.bitwiseAND(bit) != 0)


def split_by_filter(rows: DataFrame, digest: str, repeats: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` that have no equal for certain, and those that may have one."""
    hit = _hit(rows, digest, repeats, bits)
    repeats = F.broadcast(repeats)
    return rows.join(repeats, hit, "left_anti"), rows.join(repeats, hit, "left_semi")


def find_suspects(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``suspect`` of every row: whether its text may have an equal.

    Digests are written sorted within each task's file, so that each range is read by itself.
    """
    spark = docs.sparkSession
    path, checked = new_work_path(spark, "digests"), new_work_path(spark, "checked-digests")
    docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("text_sha256")).sortWithinPartitions(
        "text_sha256").write.parquet(path)
    digests = spark.read.parquet(path)
    rows = digests.count()
    ranges = digest_ranges(rows)
    bits = filter_bits(-(-rows // len(ranges)))
    for low, below in ranges:
        part = digests.where((F.col("text_sha256") >= low) & (F.col("text_sha256") < below))
        repeats = repeat_filter(part, "text_sha256", bits)
        part.join(F.broadcast(repeats), _hit(part, "text_sha256", repeats, bits), "left").select(
            "doc_id", "text_sha256", F.col("block").isNotNull().alias("suspect")).write.mode("append").parquet(checked)
    return spark.read.parquet(checked)


def label_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when the same after ``one_spaced``; null counts as empty text. Of equal texts
    the row with the smallest id is kept, and exactly one if that id repeats. A null id is kept
    only when its whole group has none. Other columns of ``docs`` are ignored; an empty table
    gives an empty result.
    """
    checked = find_suspects(docs, doc_id, text)
    single, suspects = checked.where("not suspect"), checked.where("suspect")
    # Rows alike in id and text are counted, so that no key gathers more than its different ids.
    by_id = suspects.groupBy("text_sha256", "doc_id").agg(F.count("*").alias("rows"))
    groups = by_id.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"))
    compared = (spread_join(by_id, groups, "text_sha256", F.col("doc_id"))
                .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "rows")))
                .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    passed = single.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
                           F.lit(True).alias("kept"), "text_sha256")
    return passed.select(columns).unionByName(compared.select(columns)).withColumnRenamed("doc_id", doc_id)


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, by the rules of ``label_copies``.

    All columns stay. Among rows that share text and smallest id, the first in the order of the
    remaining columns stays, so columns must be of types that Spark can sort.

    Repeated digests are found first, without the texts. Whole rows then meet one filter of those
    digests alone, so that hardly any but true copies shuffle with their texts. With more than
    ``MOST_BITS / BITS_PER_ROW`` repeated texts that filter fills up and more rows shuffle, with the same result.
    """
    repeated = saved(find_suspects(docs, doc_id, text).where("suspect").groupBy("text_sha256").count().where("count > 1"))
    bits = filter_bits(repeated.count())
    repeats = bit_filter(repeated.select(_slot(F.col("text_sha256"), bits).alias("slot")))
    digest, columns = spare_name(docs, "digest"), quoted(docs.columns)
    marked = docs.withColumn(digest, text_digest(F.col(text)))
    single, suspects = split_by_filter(marked, digest, repeats, bits)
    first = F.min(F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"),
                           F.struct(*columns).alias("row"))).alias("first")
    return single.select(*columns).unionByName(suspects.groupBy(digest).agg(first).select("first.row.*"))
