"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, written as Parquet:

1. toxic documents go,
2. of equal texts one stays,
3. of near-duplicates one stays,
4. sources are mixed to their target weights,
5. the mix is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesweek.llm.exact_dedup import drop_copies
from salesweek.llm.mixing import mix_documents
from salesweek.llm.packing import pack
from salesweek.llm.queries import read, training_labels
from salesweek.llm.simhash_dedup import drop_near_duplicates
from salesweek.llm.toxicity import drop_toxic, learn_lexicon
from salesweek.session import new_work_path


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learned lexicon does not find toxic."""
    return drop_toxic(docs, learn_lexicon(docs, training_labels(spark, folder)))


def unique(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, sources repeated or cut to their targets."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their places in token sequences."""
    return pack(docs)


STAGES = [("toxicity", clean), ("exact dedup", unique), ("near dedup", distinct), ("mixing", mixed),
          ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's output stays in the shared folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
