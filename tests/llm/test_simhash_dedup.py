"""Fingerprints, links and components against brute force."""

import random

import pytest
import xxhash

from salesweek.llm.components import component_roots
from salesweek.llm.simhash_dedup import drop_near_duplicates, fingerprint, near_duplicates, near_links

SCHEMA = "doc_id long, text string, fingerprint string"


def slow_fingerprint(text, shingle=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        high, low = sorted((find(a), find(b)), reverse=True)
        root[high] = low
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c", "É è\u00a0x y Z", "a b c a b c a b c d", "x\x1cy z w"])
def test_fingerprint(text):
    assert fingerprint(text, 3) % 2**64 == slow_fingerprint(text)


def test_links_connect_what_lies_within_the_distance(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for p in list(prints)[:60]:  # chains of neighbours
        for _ in range(rng.randrange(6)):
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(p)
    prints |= {1 << b for b in range(64)} | {0}
    signed = sorted(p - (p >> 63 << 64) for p in prints)
    links = [tuple(r) for r in near_links(spark.createDataFrame([(p,) for p in signed], "print long"), 2).collect()]
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    assert all(((a ^ b) % 2**64).bit_count() <= 2 for a, b in links)
    assert roots(signed, links) == roots(signed, near)
    found = component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {n: r for n, r in roots(signed, near).items() if n != r}
    assert {r["node"]: r["root"] for r in found} == expected


def test_a_long_chain_is_one_component(spark):
    links = [(n, n + 1) for n in range(200)] + [(500, 501), (7, 7)]
    found = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{n: 0 for n in range(1, 201)}, 501: 500}


def test_documents(spark):
    long = " ".join(f"w{n}" for n in range(3000))
    rows = [(9, long), (4, long.upper()), (7, long + " end"), (3, None), (8, " "), (5, "a b"), (5, "a b"), (None, "a  b"),
            (None, "other words entirely here")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    found = near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found if r["doc_id"]) == [
        (3, 3), (4, 4), (5, 5), (5, 5), (7, 4), (8, 3), (9, 4)]
    assert {r["component_id"] for r in found if r["doc_id"] is None} == {5, None}
    assert {r["fingerprint"] for r in found if r["doc_id"] in (3, 8)} == {"0" * 16}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [3, 4, 5, 5, None]


def test_odd_distances_and_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == drop_near_duplicates(empty).count() == 0
    with pytest.raises(ValueError, match="even"):
        near_duplicates(empty, distance=3)
