"""Spelling variants against plain comparison of all words (texts are made up for the tests)."""

import random
import re
import zlib
from collections import Counter

import pytest

from salesweek.llm import spelling
from salesweek.llm.spelling import count_words, neighbours, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


@pytest.mark.parametrize("longest", [5, 40])
def test_neighbours(spark, monkeypatch, longest):
    monkeypatch.setattr(spelling, "LONGEST", longest)
    rng = random.Random(longest)
    words = {"".join(rng.choices("abzéÿ", k=rng.randint(5, 8))) for _ in range(400)} | {"aaaaa", "aaaaaa", "aaaaaaa"}
    found = neighbours(spark.createDataFrame([(w,) for w in words], "word string"))
    assert sorted(map(tuple, found.collect())) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_endless_words(spark):
    long = "ab" * 100_000
    words = [long, long + "a", long[:70_000] + long[70_001:], "z" + long[1:], long[:-1] + "z", long + "zz"]
    found = neighbours(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {(words.index(a), words.index(b)) for a, b in found} == {
        (a, b) for a, one in enumerate(words) for b, other in enumerate(words) if one_edit(one, other)}


def test_forms_and_roots(spark):
    rows = [("haust", 1), ("hauss", 2), ("hausse", 2), ("haus's", 9), ("house", 100), ("houses", 50), ("housed", 25), ("housed$", 1),
            ("horse", 100), ("morse", 50), ("chain", 7), (None, 3)]
    rows = [r for r in rows if r[0] is None or r[0].isalpha()]
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found == {
        "haust": ("hauss", "hauss", 1, 1, 2), "hauss": (None, "hauss", 2, 2, None), "hausse": (None, "hausse", 2, 1, None),
        "house": (None, "house", 100, 3, None), "houses": ("house", "house", 50, 2, 100), "housed": ("house", "house", 25, 2, 100),
        "horse": (None, "horse", 100, 2, None), "morse": ("horse", "horse", 50, 1, 100), "chain": (None, "chain", 7, 0, None)}
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_long_chains_have_one_root(spark):
    words = ["aaaaaaaaaa"[:10 - n] + "b" * n for n in range(11)]
    found = spelling_variants(spark.createDataFrame([(w, 3 * 2 ** n) for n, w in enumerate(words)], "word string, n long"))
    assert {r["root"] for r in found.collect()} == {words[-1]}


def test_counts(spark):
    texts = [(1, "Hello HELLO wörld×x hello-there, ÉCOLE"), (1, "Hello HELLO wörld×x hello-there, ÉCOLE"), (2, None), (3, ""),
             (None, "日本hello "), *[(n, "hello typing") for n in range(4, 300)]]
    expected = Counter()
    for key, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            sign = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
            if sign % 7 == 0:
                word = word[:sign % len(word)] + word[sign % len(word) + 1:]
            expected[word] += 1
    docs = spark.createDataFrame([(k, t, "clash", 1) for k, t in texts], "doc_id long, text string, word string, n int")
    found = {r["word"]: r["n"] for r in count_words(docs, typo_every=7).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
