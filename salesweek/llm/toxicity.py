"""Toxicity by a weighted lexicon.

Texts are folded first: lookalike letters and digits that stand for letters become plain Latin
letters. An Aho-Corasick automaton then finds all terms in one pass. Terms inside an exception phrase
don't count, and the sum of weights is normalised by the text's length.

The lexicon is learned from labelled documents. A word's evidence is the number of different
neighbourhoods in which toxic and clean documents use it, so that copies of one document count once.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesweek.llm.frames import map_batches, saved
from salesweek.llm.labels import labelled_sample

#: Labelled documents to learn from; more are sampled down to about so many.
MOST_LABELLED = 10_000
MOST_TERMS = 5_000
#: Log-likelihood that a term's toxic neighbourhoods are no accident.
LEAST_EVIDENCE = 10.0

#: Cyrillic and Greek letters, and the Latin letters they look like.
_CYRILLIC = ("авеіјкмнорѕтухс", "abeijkmhopstyxc")
_GREEK = ("αβεικνορτυχω", "abeikvoptuxw")
#: Digits, and the letters they stand for. As 1 stands for i and for l, these two become one.
_DIGITS = ("0134578l", "oieastbi")
_WORD = re.compile(r"[^\W_]+")


def _folds() -> dict[int, str]:
    table = {}
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF10, 0xFF5B)):
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if base.isascii() and base.isalnum():
            table[code] = base
    for signs, letters in (_CYRILLIC, _GREEK, _DIGITS):
        table |= {ord(sign): letter for sign, letter in zip(signs, letters, strict=True)}
    return table


FOLDS = _folds()


def folded_words(text: str) -> list[str]:
    """Words of ``text`` in lower case with accents, lookalikes and digits folded to letters."""
    return _WORD.findall(text.lower().translate(FOLDS))


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, phrases in which a term is harmless, and the density at which a text is toxic."""

    terms: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    threshold: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        """Finds terms with their weight and exception phrases with None; a phrase that is a term too is an exception."""
        found = ahocorasick.Automaton()
        for term, weight in (self.terms | dict.fromkeys(self.exceptions)).items():
            found.add_word(f" {term} ", (len(term), weight))
        if len(found):
            found.make_automaton()
        return found


def density(words: list[str], automaton: ahocorasick.Automaton) -> float:
    """Sum of the weights of all terms outside exception phrases, divided by the logarithm of the number of words."""
    if not words or not len(automaton):
        return 0.0
    terms, phrases = [], []
    for end, (length, weight) in automaton.iter(f" {' '.join(words)} "):
        if weight is None:
            phrases.append((end - length, end))
        else:
            terms.append((end - length, end, weight))
    if phrases:
        phrases.sort()
        starts, reach = [start for start, _ in phrases], list(accumulate((end for _, end in phrases), max))
        # A term is covered if a phrase that begins no later ends no earlier.
        terms = [t for t in terms if not (at := bisect_right(starts, t[0])) or reach[at - 1] < t[1]]
    return max(0.0, sum(weight for _, _, weight in terms)) / math.log2(len(words) + 2)


def _term_weights(sample: DataFrame) -> dict[str, float]:
    def build():
        def uses(batch: dict[str, list]) -> dict[str, list]:
            rows = set()
            for text, label in zip(batch["text"], batch["label"]):
                words = folded_words(text or "")
                for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                    if len(word) > 2:
                        rows.add((word, zlib.crc32(f"{before} {after}".encode()), label))
            return {"word": [r[0] for r in rows], "near": [r[1] for r in rows], "label": [r[2] for r in rows]}

        return uses

    uses = map_batches(sample, build, pa.schema([("word", pa.string()), ("near", pa.int64()), ("label", pa.int64())]))
    words = saved(uses.distinct().groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    totals = words.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not totals["toxic"] or not totals["clean"]:
        return {}
    share = totals["toxic"] / (totals["toxic"] + totals["clean"])
    uses_of = F.col("toxic") + F.col("clean")
    evidence = (F.col("toxic") * F.log(F.col("toxic") / (uses_of * share))
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (uses_of * (1 - share)))).otherwise(0))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - math.log(share / (1 - share))
    best = (words.where("toxic > clean").select("word", evidence.alias("evidence"), odds.alias("weight"))
            .where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "word").limit(MOST_TERMS))
    return {r["word"]: r["weight"] for r in best.collect()}


def _harmless_phrases(sample: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Pairs of a term and its neighbour that mostly clean documents use."""

    def build():
        def phrases(batch: dict[str, list]) -> dict[str, list]:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                words = folded_words(text or "")
                pairs = {f"{a} {b}" for a, b in zip(words, words[1:]) if a in lexicon.terms or b in lexicon.terms}
                rows += [(pair, label) for pair in pairs]
            return {"phrase": [r[0] for r in rows], "label": [r[1] for r in rows]}

        return phrases

    found = map_batches(sample, build, pa.schema([("phrase", pa.string()), ("label", pa.int64())]))
    clean = found.groupBy("phrase").agg(F.count("*").alias("docs"), F.avg("label").alias("toxic")).where(
        "docs >= 5 and toxic < 0.1").orderBy(F.desc("docs"), "phrase").limit(MOST_TERMS)
    return frozenset(r["phrase"] for r in clean.collect())


def best_threshold(scored: list[tuple[float, int]]) -> float:
    """The density that separates toxic from clean documents with the fewest errors."""
    scored = sorted(scored)
    errors = sum(1 for _, label in scored if not label)
    best, threshold = errors + 1, 1.0
    for (low, label), (high, _) in zip(scored, [*scored[1:], (scored[-1][0] * 2 + 1, 1)] if scored else []):
        errors += 1 if label else -1
        if low < high and errors < best:
            best, threshold = errors, (low + high) / 2
    return threshold


def learn_lexicon(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "toxic", most: int = MOST_LABELLED) -> Lexicon:
    """A lexicon from the documents that ``labels`` marks 1 (toxic) or 0 (clean).

    At most about ``most`` labelled documents are used. Without labels of both kinds the lexicon
    is empty and every text scores 0.
    """
    sample = saved(labelled_sample(docs, labels, doc_id, text, label, most))
    lexicon = Lexicon(_term_weights(sample))
    if not lexicon.terms:
        return lexicon
    lexicon = Lexicon(lexicon.terms, _harmless_phrases(sample, lexicon))

    def build():
        automaton = lexicon.automaton()
        return lambda batch: {"density": [density(folded_words(t or ""), automaton) for t in batch["text"]],
                              "label": batch["label"]}

    scored = map_batches(sample, build, pa.schema([("density", pa.float64()), ("label", pa.int64())])).collect()
    return Lexicon(lexicon.terms, lexicon.exceptions, best_threshold([tuple(r) for r in scored]))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row; 0.5 lies at the lexicon's threshold.

    Null, empty and wordless texts score 0. Texts are read whole, and repeated rows are scored each.
    """

    def build():
        automaton = lexicon.automaton()

        def score(batch: dict[str, list]) -> dict[str, list]:
            found = [density(folded_words(t or ""), automaton) for t in batch["text"]]
            return {"doc_id": batch["doc_id"], "score": [d / (d + lexicon.threshold) for d in found]}

        return score

    chosen = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].alias("text"))
    return map_batches(chosen, build, pa.schema([("doc_id", pa.int64()), ("score", pa.float64())]))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text: str = "text", limit: float = 0.5) -> DataFrame:
    """``docs`` whose score is below ``limit``, with all columns."""

    # Plain names while in Python, which can't take names with dots.
    plain, at = docs.toDF(*[f"c{n}" for n in range(len(docs.columns))]), docs.columns.index(text)

    def keep(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            found = [density(folded_words(t or ""), automaton) for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array([d / (d + lexicon.threshold) < limit for d in found], pa.bool_()))

    return plain.mapInArrow(keep, plain.schema).toDF(*docs.columns)
