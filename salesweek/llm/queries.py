"""The corpus operations on whole tables in a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesweek.llm.byte_pairs import encode_texts, text_checksums
from salesweek.llm.exact_dedup import label_copies
from salesweek.llm.frames import spare_name
from salesweek.llm.hard_negatives import mine_hard_negatives, whole_vectors
from salesweek.llm.mixing import schedule
from salesweek.llm.packing import pack
from salesweek.llm.quality_votes import learn_voters, score_quality
from salesweek.llm.resharding import reshard, rewrite_changed
from salesweek.llm.section_tokens import count_section_tokens
from salesweek.llm.simhash_dedup import near_duplicates
from salesweek.llm.spelling import count_words, spelling_variants
from salesweek.llm.topk_search import top_k, usable
from salesweek.llm.toxicity import learn_lexicon, score_toxicity
from salesweek.llm.url_filter import Rule, judge_urls
from salesweek.session import new_work_path

SHARDS = 16
URL_RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"),
             Rule("org/fr/", "allow"))
GOOD_FROM = 0.3
TOXIC_FROM = 0.5


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that may be learned from."""
    return read(spark, folder, "labels").where(~held_out(F.col("doc_id")))


def reshard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 shards of near equal size, most of them left where they are.

    A document's size is its text's UTF-8 bytes and 1; its old shard is its file. Shards that change
    are written to the shared folder with all columns, and the rows are read from there; the others
    are read from the files they keep.
    """
    docs = read(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    size, file, position, shard, slot = (spare_name(docs, name) for name in ("size", "file", "position", "shard", "slot"))
    docs = docs.select("*", (F.octet_length(text) + 1).cast("bigint").alias(size), F.col("_metadata.file_path").alias(file),
                       F.col("_metadata.row_index").alias(position))
    placed = reshard(docs, SHARDS, file, position, size, shard, slot)
    path = new_work_path(spark, "shards")
    changed = rewrite_changed(placed, file, path, shard, slot)
    written = spark.read.schema(placed.schema).parquet(path)
    kept = placed.join(F.broadcast(changed), shard, "left_anti")
    return written.unionByName(kept).select(
        "doc_id", F.col(size).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        F.col(shard).alias("shard"), F.col(slot).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return count_section_tokens(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, against all."""
    vectors = read(spark, folder, "embeddings").where(usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), F.transform(
            "embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return top_k(vectors, vectors.where("id % 50 = 0"), 5)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rule or by its path template."""
    return judge_urls(read(spark, folder, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from the labels that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, learn_voters(docs, training_labels(spark, folder)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of those with equal text."""
    return label_copies(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a lexicon learned from the labels that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learn_lexicon(docs, training_labels(spark, folder)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near-duplicates."""
    return near_duplicates(read(spark, folder, "documents"), shingle=3, distance=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with sources at weights 5, 2 and 1 takes."""
    return schedule(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2,048, with a checksum of each piece's ids."""
    return pack(read(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the text decoded from them, as counts and checksums."""
    return text_checksums(encode_texts(read(spark, folder, "documents"), decoded=True))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, mined from all vectors.

    Every seventh vector is given the next label, so that labels are not simply nearness.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, folder, "embeddings").select("vec_id", label.alias("label"), "embedding")
    return mine_hard_negatives(whole_vectors(vectors, "vec_id", "label", "embedding"), F.col("id") % 50 == 0)


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word of the documents with the more frequent spelling that it is a variant of.

    One in 97 uses of a word in a document loses a letter, so that there are known variants.
    """
    return spelling_variants(count_words(read(spark, folder, "documents"), typo_every=97))
