"""Mixing sources to target weights by weighted fair queueing.

The documents of a source stand in a shuffled queue. A document's virtual finish time is the
number of its source's words up to and with it, divided by the source's target; a source whose
target exceeds its size passes its queue again. All documents are served in the order of their
finish times until the word budget is used up. As the targets sum to the budget, that moment is
virtual time 1, so no total has to be carried from one sorted partition to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesweek.llm.frames import quoted, saved, small_or_plain, spare_name

WEIGHTS = (5.0, 2.0, 1.0)
MOST_PASSES = 3
#: A source's queue is cut into so many stretches, whose sums are added up first.
_STRETCH_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def queue_place(doc_id: Column, text: Column, seed: int) -> Column:
    """Place in the shuffled queue: the same for the same document on every run."""
    return F.xxhash64(F.lit(seed), doc_id, text)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, passes: int = MOST_PASSES) -> DataFrame:
    """``target`` words for each row (``source``, ``source_size``) of ``sizes``.

    Sources in code point order, null last, take the weights in turn and share the sum of all
    sizes. A target stops at ``passes`` times its source's size; the rest is shared by weight
    among the others. Filling sources in the order in which they reach their limit, the final
    words per unit of weight are the highest level met on the way. The table has one row per
    source, which is why its windows need no partitions.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(passes))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return rows.withColumn("level", level).select(
        "source", "source_size",
        F.least("most", F.col("weight") * F.max("level").over(Window.partitionBy())).alias("target"))


def schedule(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             weights: Sequence[float] = WEIGHTS, passes: int = MOST_PASSES, seed: int = 17) -> DataFrame:
    """The mix as one row per document, in the order of first finish times.

    Columns: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` (words the
    mix takes, repeats counted), ``finish`` (virtual finish time of the first pass) and ``place``.
    The document being served when the budget ends gives only its first words. Null and empty
    texts have size 0 and give nothing; rows alike in every respect count separately.
    """
    alike = ["doc_id", "source", "size", "place"]
    sizes = saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                              word_count(F.col(text)).alias("size"),
                              queue_place(F.col(doc_id), F.col(text), seed).alias("place")))
    stretch = F.shiftright("place", 64 - _STRETCH_BITS).alias("stretch")
    rows = sizes.groupBy(*alike).agg(F.count("*").alias("rows")).withColumn("stretch", stretch)
    sums = sizes.groupBy("source", stretch).agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, passes)
    queue = Window.partitionBy("source").orderBy("stretch")
    before = sums.withColumn("before", F.sum("words").over(queue) - F.col("words")).drop("words")
    before = before.withColumnRenamed("source", "of").join(
        small_or_plain(targets), F.col("of").eqNullSafe(F.col("source"))).drop("of")
    before = before.withColumnsRenamed({"source": "of", "stretch": "in"})
    placed = rows.join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("in")))
    within = Window.partitionBy("source", "stretch").orderBy("place", "doc_id", "size")
    words = F.col("size") * F.col("rows")
    start = F.col("before") + F.sum(words).over(within) - words
    placed = (placed.withColumn("start", start)
              .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("rows") - 1)))
              .withColumn("start", F.col("start") + F.col("copy") * F.col("size")))
    left = F.round("target").cast("bigint") - F.col("start")
    taken = sum((F.greatest(F.lit(0), F.least("size", left - n * F.col("source_size"))) for n in range(passes)),
                F.lit(0).cast("bigint"))
    finish = F.coalesce(F.try_divide(F.col("start") + F.col("size"), F.col("target")), F.lit(0.0))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"),
                         finish.alias("finish"), "place").orderBy("finish", "place", "doc_id")


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                  weights: Sequence[float] = WEIGHTS, passes: int = MOST_PASSES, seed: int = 17) -> DataFrame:
    """``docs`` mixed: whole documents, repeated as the schedule takes them, sorted by finish time.

    A source's last pass ends at a place in its queue, so each document's number of copies
    follows from its own place and texts need no join by document. The document at the end is
    taken whole if the schedule takes at least half of it. Documents without words stay once.
    """
    plan = schedule(docs, doc_id, text, source, weights, passes, seed)
    full = F.floor(F.try_divide("target", "source_size"))
    last = F.col("taken") - full * F.col("size")
    ends = (plan.where("size > 0").groupBy(F.col("source").alias("of"), full.alias("full"),
                                           F.try_divide("source_size", "target").alias("pace"))
            .agg(F.max(F.when(last * 2 >= F.col("size"), F.col("place"))).alias("end")))
    names = {c: spare_name(docs, c) for c in ("of", "full", "pace", "end", "at", "pass")}
    ends = small_or_plain(ends.withColumnsRenamed(names))
    of, full, pace, end, at, turn = (F.col(n) for n in names.values())
    rows = docs.withColumn(names["at"], queue_place(F.col(doc_id), F.col(text), seed)).join(
        ends, of.eqNullSafe(F.col(source)), "left")
    copies = F.when(word_count(F.col(text)) == 0, 1).otherwise(
        full + F.when(at <= end, 1).otherwise(0)).cast("int")
    rows = rows.withColumn(names["pass"], F.explode(F.when(copies > 0, F.sequence(F.lit(0), copies - 1))))
    share = at / F.lit(2.0 ** 64) + 0.5
    return rows.orderBy((turn + share) * F.coalesce(pace, F.lit(0.0)), at).select(*quoted(docs.columns))
