"""Spelling variants: words one letter apart, found by walking a trie held in a table.

The trie of all words is a table of edges. States (word, position, node, edits) are joined with the
edges of one level after the other: a state moves to the child that its word's next letter names,
or, having no edit yet, to any other child. A state that ends with its word after one edit has
found a neighbour.

One edit leaves a word's first or second half as it is. So every word is entered in both reading
directions and edited in the half that comes last, where nodes have few children. Its first
half is its own path through the trie and takes no joins. Words of more than ``LONGEST`` letters,
which would need a join for each letter, are compared with those that share a half instead.
"""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesweek.llm.frames import map_batches, saved, small_or_plain
from salesweek.session import new_work_path

#: Letters of the longest word that takes the trie.
LONGEST = 40
#: Edges of a level that are broadcast, at under 100 bytes each.
MOST_EDGES = 200_000
#: Ends every word; sorts below all letters.
END = "$"
_LETTERS = bytes(b if chr(b).isascii() and chr(b).isalpha() or b >= 0xC0 else 0x20 for b in range(256)).lower()
_PAIRS = pa.schema([("a", pa.string()), ("b", pa.string())])


def count_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_letters: int = 5,
                least_uses: int = 3, typo_every: int = 0) -> DataFrame:
    """``word`` and its number of uses ``n`` in all texts, for words of enough letters and uses.

    A word is a longest run of A-Z, a-z and U+00C0 to U+00FF, of which A-Z are lower-cased. With
    ``typo_every``, a word loses a letter in the documents in which the CRC-32 h of ``<doc_id>:<word>``
    is a multiple of it: the one at h modulo its length. Null texts have no words, repeated rows
    count each, and a null id reads as empty text.
    """

    def build():
        def count(batch: dict[str, list]) -> dict[str, list]:
            uses: Counter[bytes] = Counter()
            for key, value in zip(batch["id"], batch["text"]):
                # One byte for each letter; what is no letter becomes a space.
                words = Counter((value or "").encode("latin-1", "replace").translate(_LETTERS).split())
                start = zlib.crc32(f"{'' if key is None else key}:".encode())
                for word, n in words.items():
                    if typo_every:
                        sign = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                        if sign % typo_every == 0:
                            at = sign % len(word)
                            word = word[:at] + word[at + 1:]
                    if len(word) >= least_letters:
                        uses[word] += n
            return {"word": [w.decode("latin-1") for w in uses], "n": list(uses.values())}

        return count

    chosen = docs.select(docs[f"`{doc_id}`"].cast("bigint").alias("id"), docs[f"`{text}`"].alias("text"))
    counts = map_batches(chosen, build, pa.schema([("word", pa.string()), ("n", pa.int64())]))
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses)


def _letter(path: Column, at: Column) -> Column:
    return F.substring(path, at + 1, F.lit(1))


def _paths(words: DataFrame) -> DataFrame:
    """Every word in both reading directions, each with its own root, and ``half``: where edits begin."""
    both = F.array(F.concat(F.lit(">"), "word", F.lit(END)), F.concat(F.lit("<"), F.reverse("word"), F.lit(END)))
    half = (F.floor(F.char_length("word") / 2) + 1).cast("int")
    return words.select(F.explode(both).alias("path"), half.alias("half"))


def _edges(paths: DataFrame) -> DataFrame:
    """``level``, ``node``, ``letter`` and the letters that may follow: the trie from the middle of words on.

    A neighbour's middle lies at most one letter after a word's own, so edges begin one level before it.
    """
    level = F.explode(F.sequence(F.col("half") - 1, F.char_length("path") - 1))
    steps = paths.select("path", level.alias("level"))
    return steps.groupBy("level", F.substring("path", F.lit(1), F.col("level")).alias("node"),
                         _letter(F.col("path"), F.col("level")).alias("letter")).agg(
        F.array_join(F.collect_set(_letter(F.col("path"), F.col("level") + 1)), "").alias("follow"))


def _by_trie(words: DataFrame) -> DataFrame:
    """(``a``, ``b``) for words of at most ``LONGEST`` letters that one edit of ``a`` turns into ``b``.

    Replacements are found from the word that sorts first, and insertions as removals from the other.
    """
    spark = words.sparkSession
    paths = saved(_paths(words))
    folder = new_work_path(spark, "trie")
    _edges(paths).write.partitionBy("level").parquet(f"{folder}/edges")
    edges = spark.read.schema("node string, letter string, follow string, level int").parquet(f"{folder}/edges")
    levels = {r["level"]: r["count"] for r in edges.groupBy("level").count().collect()}  # at most LONGEST + 2 rows
    states = None
    for level in sorted(levels):
        here = edges.where(F.col("level") == level).drop("level")
        if levels[level] <= MOST_EDGES:
            here = F.broadcast(here)
        entering = paths.where((F.col("half") <= level) & (F.char_length("path") > level + 1)).select(
            "path", F.substring("path", F.lit(1), F.lit(level)).alias("node"))
        # The letter at this position is removed: the state stays at its node.
        edited = entering.select("path", F.lit(level + 1).alias("at"), "node")
        if states is not None:
            edited = edited.unionByName(states)
        edited = edited.withColumn("letter", _letter(F.col("path"), F.col("at")))
        after = _letter(F.col("path"), F.col("at") + 1)
        moved = edited.join(here, ["node", "letter"]).where(
            (F.col("letter") == END) | F.contains("follow", after))
        own = _letter(F.col("path"), F.lit(level))
        replaced = entering.join(here, "node").where(
            (F.col("letter") > own) & F.contains("follow", _letter(F.col("path"), F.lit(level + 1))))
        states = moved.select("path", (F.col("at") + 1).alias("at"), F.concat("node", "letter").alias("node")).unionByName(
            replaced.select("path", F.lit(level + 1).alias("at"), F.concat("node", "letter").alias("node")))
        target = f"{folder}/states/after={level}"
        states.write.parquet(target)
        states = spark.read.schema("path string, at int, node string").parquet(target)
    if states is None:
        return words.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0)

    def word(path: str) -> Column:
        inner = F.substring(path, F.lit(2), F.char_length(path) - 2)
        return F.when(F.startswith(F.col(path), F.lit("<")), F.reverse(inner)).otherwise(inner)

    ended = spark.read.schema("path string, at int, node string").parquet(*[f"{folder}/states/after={n}" for n in levels])
    return ended.where(F.endswith("node", F.lit(END))).select(word("path").alias("a"), word("node").alias("b"))


def _one_edit(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced turns ``a`` into ``b``, a different word of like length."""
    a, b = sorted((a, b), key=len)
    same, differ = 0, len(a) + 1  # a's first letters that b begins with; halving the rest skips along endless words
    while differ - same > 1:
        middle = (same + differ) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            differ = middle
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _by_halves(words: DataFrame) -> DataFrame:
    """(``a``, ``b``) for neighbours of which both have ``LONGEST`` letters or more.

    If one edit turns one word into the other, they share the first half of the shorter one's length
    or the rest of it at their ends.
    """
    size = F.char_length("word")
    long = words.where(size >= LONGEST).select("word", F.explode(F.array(size, size - 1)).alias("length"))
    half = F.floor(F.col("length") / 2).cast("int")
    keys = long.select("word", F.explode(F.array(
        F.struct("length", F.lit(0).alias("side"), F.md5(F.substring("word", F.lit(1), half)).alias("part")),
        F.struct("length", F.lit(1).alias("side"), F.md5(F.right("word", F.col("length") - half)).alias("part")))).alias("key"))
    one, other = keys.withColumnRenamed("word", "a"), keys.withColumnRenamed("word", "b")

    def build():
        def verify(batch: dict[str, list]) -> dict[str, list]:
            found = [(a, b) for a, b in zip(batch["a"], batch["b"]) if _one_edit(a, b)]
            return {"a": [a for a, _ in found], "b": [b for _, b in found]}

        return verify

    return map_batches(one.join(other, "key").where("a < b").select("a", "b"), build, _PAIRS)


def neighbours(words: DataFrame) -> DataFrame:
    """(``word``, ``near``) for every two of the different ``words`` that differ by one letter
    inserted, deleted or replaced, once in each order."""
    short = _by_trie(words.where(F.char_length("word") <= LONGEST).select("word"))
    pairs = short.unionByName(_by_halves(words)).where("a != b")
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of ``words`` (``word``, ``n``).

    A word's form is its most frequent neighbour, ties by code point, if that is at least ``times`` (2
    or more) times as frequent; else null. The root is where following forms ends. Null words are
    left out, and an empty table gives an empty result.
    """
    words = saved(words.where("word is not null"))
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = saved(neighbours(words)).join(small_or_plain(counts, MOST_EDGES), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(
        F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    has_form = -F.col("best.order") >= times * F.col("n")
    rows = saved(words.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(has_form, -F.col("best.order")).alias("form_n")))
    # Every round doubles the steps taken; forms grow at least twofold, so there are few.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = saved(roots)
        further = roots.join(small_or_plain(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), MOST_EDGES),
                             "root", "left")
        if further.where("next is not null").isEmpty():
            break
        roots = further.select("word", F.coalesce("next", "root").alias("root"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
