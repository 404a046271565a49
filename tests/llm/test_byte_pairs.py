"""Byte-pair encoding against the tokenizers library (texts are made up for the tests)."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesweek.llm.byte_pairs import decode_texts, default_vocabulary, encode_texts, load_vocabulary, text_checksums

PARTS = [*"aAbthe ß\t\n  '''sre1٣😀", "\r\n", "\x85", " the", "<|endoftext|>", "<|end", "xylophonist", "é", "é"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


def test_random_texts(library):
    rng, pairs = random.Random(5), load_vocabulary(default_vocabulary())
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(3_000)]
    for text, found in zip(texts, pairs.encode_all(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids_of(found) == expected
        assert pairs.decode(found) == library.decode(expected, skip_special_tokens=False) == text


def test_special_tokens_as_text(library):
    pairs = load_vocabulary(default_vocabulary())
    found, = pairs.encode_all(["a<|endoftext|>b"], special=False)
    assert 50256 not in ids_of(found) and pairs.decode(found) == "a<|endoftext|>b"


@pytest.mark.parametrize("text", [" " * 1_500_000 + "a", "\n" * 300_000, "a" * 300_000, "ab" * 20, "x" * 33])
def test_endless_pieces(library, text):
    found, = load_vocabulary(default_vocabulary()).encode_all([text])
    assert ids_of(found) == library.encode(text, add_special_tokens=False).ids


def test_both_ways_of_merging_agree():
    rng, pairs = random.Random(6), load_vocabulary(default_vocabulary())
    for _ in range(300):
        data = bytes(rng.choices(b"aehintrs '", k=16))
        ids = pairs._letters[np.frombuffer(data, np.uint8)]
        together = pairs.merges.apply_all(ids[None])[0]
        assert pairs.merges.apply(ids.tolist()) == together[together >= 0].tolist()


def test_rows(spark):
    schema = "doc_id long, text string, ids string, `a.b` int"
    docs = spark.createDataFrame([(1, "the cat", "x", 1), (1, "the cat", "x", 1), (2, None, None, None), (None, "", "", 0)], schema)
    encoded = encode_texts(docs)
    rows = sorted(map(tuple, text_checksums(decode_texts(encoded)).collect()), key=str)
    def digest(data):
        return hashlib.sha256(data).hexdigest()

    cat = np.array([1169, 3797], "<u4").tobytes()
    assert rows == sorted([(1, 2, digest(cat), digest(b"the cat"))] * 2 + [(n, 0, digest(b""), digest(b"")) for n in (2, None)], key=str)
    assert sorted(map(tuple, text_checksums(encode_texts(docs, decoded=True)).collect()), key=str) == rows
    assert decode_texts(encode_texts(docs.limit(0))).count() == 0
