"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesweek.llm.frames import small_or_plain

_PARTS = 1 << 30


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, most: int) -> DataFrame:
    """(``text``, ``label``) of about ``most`` labelled documents, chosen by the hash of their id.

    Null labels are left out, and an id labelled more than once counts with its highest label.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(
        F.max(label).cast("bigint").alias("label"))
    share = int(_PARTS * min(1.0, most / max(1, known.count())))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(_PARTS)) < share)
    texts = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
    return texts.join(small_or_plain(chosen), "id").select("text", "label")
