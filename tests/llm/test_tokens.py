"""Packing and section counts by exact round trips through the tokenizer."""

import os
from array import array
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from salesweek.llm.packing import fill_sequences, pack, piece_cuts, plan_sequences
from salesweek.llm.section_tokens import count_section_tokens
from salesweek.llm.tokens import default_ranks, load_encoding, token_ids

TEXTS = [None, "", "one", "Ein Satz über Äpfel.\n\nNoch einer  mit   Lücken \n", "<|endoftext|> stays text", "two  <|endoftext|>\n\n<|endoftext|><|endoftext|", "日本語\n😀 ok",
         "word " * 9000, *[f"line {n}\n" * n for n in range(200)], *["same text"] * 50]
SCHEMA = "doc_id long, text string, length string"


def encoder(special_as_text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    if special_as_text:
        tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return encoder(special_as_text=True)


def test_every_token_lies_in_one_piece_of_a_gapless_sequence(spark):
    encode = encoder(special_as_text=False)
    assert encode("a <|endoftext|>\n")[-2] == 50256
    pieces = pack(spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)], SCHEMA).repartition(7)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for n, text in enumerate(TEXTS):
        ids, at = [*encode(text), 1], 0
        for p in sorted(by_doc[n], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            at += p["length"]
            assert array("I", bytes(p["ids"])).tolist() == ids[p["start"]:at]
        assert at == len(ids)
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 2048
    tokens = sum(p["length"] for p in pieces)
    assert len(by_sequence) <= tokens / 2048 * 1.02 + 2


def test_cuts_add_up_and_waste_little():
    cuts = piece_cuts(2048)
    assert all(sum(c) == n for n, c in enumerate(cuts))
    assert sum(2048 / (2048 // p) - p for c in cuts for p in c) / len(cuts) < 3


def test_tasks_fill_their_own_sequences(spark):
    docs = spark.range(0, 3_000, 1, 2).selectExpr("id AS doc_id", "repeat('word ', int(id % 700)) AS text")
    rows = fill_sequences(docs, "doc_id", "text", 2048, 1, default_ranks()).drop("ids").collect()
    filled, left = defaultdict(list), defaultdict(int)
    for r in rows:
        if r["sequence"] is None:
            left[r["task"], r["kind"]] += 1
        else:
            filled[r["task"], r["sequence"]].append(r)
    assert all(len(pieces) == pieces[0]["kind"] for pieces in filled.values())
    assert all(count < kind for (_, kind), count in left.items())


def test_left_over_pieces_share_sequences():
    full, rest = plan_sequences({1: 2, 2: 5, 4: 3, 2048: 7}, 2048)
    assert full == [(1, 2, 0), (2, 4, 2), (4, 0, 4), (2048, 0, 4)]
    assert len(rest) == 1 + 3 + 7
    room = defaultdict(lambda: 2048)
    for kind, _, sequence in rest:
        room[sequence] -= 2048 // kind
    assert min(room.values()) >= 0 and sorted(room) == [4, 5]


def test_section_counts_add_up_to_the_whole_text(spark, encode):
    docs = spark.createDataFrame([(n, t, "a\nb") for n, t in enumerate(TEXTS)], SCHEMA)
    sections = defaultdict(list)
    for row in count_section_tokens(docs, fields=("length", "text")).collect():
        sections[row["doc_id"]].append(row)
    for n, text in enumerate(TEXTS):
        whole = "a\nb\n" + (text or "")
        rows = sorted(sections[n], key=lambda r: r["start"])
        assert len(rows) == whole.count("\n") + 1
        assert sum(r["tokens"] for r in rows) == len(encode(whole))
        assert sum(r["chars"] for r in rows) == len(whole)
        assert [r["field"] for r in rows[:3]] == ["length", "length", "text"]


def test_section_counts_equal_a_walk_over_the_tokens(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [t for t in TEXTS if t and len(t) < 1_000] + ["\n\n a\n  \n\nb\n", "é\n\n\n😀😀\n日本\n"]
    docs = spark.createDataFrame([(n, t, None) for n, t in enumerate(texts)], SCHEMA)
    found = {(r["doc_id"], r["section"]): r["tokens"] for r in count_section_tokens(docs).collect()}
    for n, text in enumerate(texts):
        data, at, lines = text.encode(), 0, defaultdict(int)
        for token in tokenizer.encode(text, add_special_tokens=False).tokens:
            lines[data[:at].decode(errors="ignore").count("\n")] += 1
            at += len(token)  # the vocabulary writes each byte as one character
        assert at == len(data)
        assert [found[n, line] for line in range(text.count("\n") + 1)] == [lines[line] for line in range(text.count("\n") + 1)]


def test_a_crossing_token_belongs_to_its_first_character(spark, encode):
    text = "a\n\n"  # two line feeds at the end are one token
    assert len(encode(text)) == 2
    rows = count_section_tokens(spark.createDataFrame([(1, text, None)], SCHEMA)).orderBy("start").collect()
    assert [r["tokens"] for r in rows] == [2, 0, 0]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert pack(empty).count() == 0
    assert count_section_tokens(empty).count() == 0


@pytest.mark.parametrize("text", [f"a{space * count}b<|endoftext|>" for space in " \t\n" for count in (10, 1_000_000, 3_000_000)] + [" \n" * 600_000],
                         ids=lambda text: f"{text[1]!r} {len(text)}")
def test_long_white_space(text):
    ranks = load_encoding(default_ranks())
    for special in (True, False):
        assert token_ids(ranks, text, special).tolist() == encoder(special_as_text=not special)(text)
