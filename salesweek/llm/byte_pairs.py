"""Byte-pair encoding and decoding of whole texts.

A text is cut into pieces (words, numbers, punctuation, white space), and each piece starts as one
token for each byte. The ranks of adjacent pairs lie in the leaves of a segment tree whose inner
nodes hold the lowest rank below them. The root tells whether a pair can be merged and leads to the
leftmost one of lowest rank; a merge changes three leaves and the nodes above them. A piece of n
bytes thus takes n log n steps, so that even a text of one endless piece is encoded whole.
"""

from __future__ import annotations

import json
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import chain, pairwise, zip_longest

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesweek.llm.frames import map_batches

#: How byte-level vocabularies cut a text before merging.
PIECES = regex.compile(r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s++""")
#: Pieces whose ids a worker remembers.
REMEMBERED = 200_000
#: Characters of text encoded together.
_TOGETHER = 1_000_000
#: Rows in Python at once.
_ROWS = 500
#: Longest piece in bytes that is encoded together with others.
_SHORT = 32
_NONE = 2**31 - 1


class Merges:
    """The mergeable pairs of ids in order of rank, and the id that each becomes."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
        self.merged = [new for _, _, new in merges]
        pairs = np.array(merges, np.int64).reshape(-1, 3)
        self._base = int(pairs.max(initial=0)) + 2
        keys = (pairs[:, 0] + 1) * self._base + pairs[:, 1] + 1
        # One more entry that no pair has keeps every search inside the table.
        self._order = np.append(np.argsort(keys), len(keys))
        self._keys = np.append(keys, -1)[self._order]
        self._keys[-1] = np.iinfo(np.int64).max
        self._merged = np.array([*self.merged, -1], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; -1 is no id."""
        keys = (left + 1) * self._base + right + 1
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._order[at], _NONE)

    def apply(self, ids: list[int]) -> list[int]:
        """``ids`` after merging the leftmost pair of lowest rank until none can be merged."""
        count, ranks = len(ids), self.ranks
        if count < 2:
            return ids
        size = 1 << (count - 2).bit_length()
        tree = array("i", [_NONE]) * size
        tree.extend(ranks.get(pair, _NONE) for pair in pairwise(ids))
        tree.extend(array("i", [_NONE]) * (size - count + 1))
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = array("i", range(1, count + 1)), array("i", range(-1, count - 1))
        while (low := tree[1]) != _NONE:
            node = 1
            while node < size:
                node *= 2
                node += tree[node] != low
            left = node - size
            right = after[left]
            after[left] = end = after[right]
            ids[left], ids[right] = self.merged[low], -1
            changed = [(left, _NONE)]
            if end < count:
                before[end] = left
                changed = [(left, ranks.get((ids[left], ids[end]), _NONE)), (right, _NONE)]
            if left:
                changed.append((before[left], ranks.get((ids[before[left]], ids[left]), _NONE)))
            for leaf, rank in changed:
                node = size + leaf
                while node and tree[node] != rank:
                    tree[node] = rank
                    rank = min(rank, tree[node ^ 1])
                    node = node >> 1
        return [i for i in ids if i >= 0]

    def apply_all(self, ids: np.ndarray) -> np.ndarray:
        """``apply`` for every row of ``ids`` at once: a power of two of columns, -1 behind a row's end and for merged ids.

        All rows take a step together, each in its own tree.
        """
        rows, size = ids.shape
        # A column on either side stands for what lies beyond the ends. All places count through the flat arrays.
        wide = size + 2
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=-1).ravel()
        after = np.arange(1, len(ids) + 1)
        before = after - 2
        grid = ids.reshape(rows, wide)
        tree = np.full((rows, 2 * size), _NONE, np.int32)
        tree[:, size:] = self._rank(grid[:, 1:-1], grid[:, 2:])
        for node in range(size - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        row = np.flatnonzero(tree[:, 1] != _NONE)
        tree = tree.ravel()
        while len(row):
            top, first = row * (2 * size), row * wide + 1
            low, node = tree[top + 1], 1
            for _ in range(size.bit_length() - 1):
                node = node * 2
                node = node + (tree[top + node] != low)
            left = first + node - size
            right = after[left]
            end, start, new = after[right], before[left], self._merged[low]
            ids[left], ids[right] = new, -1
            after[left], before[end] = end, left
            tree[top + size + right - first] = _NONE
            tree[top + node] = self._rank(new, ids[end])
            # Before the first id there is no pair; the last leaf, which never has one, takes its place.
            tree[top + size + (start - first) % size] = self._rank(ids[start], new)
            for leaf in (right - first, node - size, (start - first) % size):
                at = size + leaf
                for _ in range(size.bit_length() - 1):
                    at = at >> 1
                    below = top + 2 * at
                    tree[top + at] = np.minimum(tree[below], tree[below + 1])
            row = row[tree[top + 1] != _NONE]
        return grid[:, 1:-1]


class BytePairs:
    """A byte-level vocabulary: ``tokens`` by id, how they merge, and ``special`` tokens by their text."""

    def __init__(self, tokens: Mapping[int, bytes], merges: Merges, special: Mapping[str, int]):
        self.tokens = dict(tokens) | {number: text.encode() for text, number in special.items()}
        self.special, self.merges = special, merges
        self._letters = np.full(256, -1, np.int64)
        for number, data in tokens.items():
            if len(data) == 1:
                self._letters[data[0]] = number
        # Of special tokens that begin at the same place, the longest counts.
        names = sorted(map(regex.escape, special), key=len, reverse=True)
        self._cuts = regex.compile(f"({'|'.join(names)})") if names else None
        self._known: dict[str, bytes] = {}

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode ``pieces``, short ones of like length together."""
        by_size = defaultdict(list)
        for piece in pieces:
            data = piece.encode()
            if len(data) > _SHORT:
                ids = self.merges.apply(self._letters[np.frombuffer(data, np.uint8)].tolist())
                self._known[piece] = np.array(ids, "<u4").tobytes()
            else:
                by_size[1 << (len(data) - 1).bit_length()].append((piece, data))
        for size, found in by_size.items():
            data = b"".join(d.ljust(size, b"\0") for _, d in found)
            ids = self._letters[np.frombuffer(data, np.uint8)].reshape(-1, size)
            ids[np.arange(size) >= np.array([len(d) for _, d in found])[:, None]] = -1
            merged = self.merges.apply_all(ids)
            there = merged >= 0
            flat, ends = merged[there].astype("<u4").tobytes(), (4 * there.sum(1).cumsum()).tolist()
            for (piece, _), start, end in zip(found, [0, *ends], ends):
                self._known[piece] = flat[start:end]

    def encode_all(self, texts: Sequence[str], special: bool = True) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers.

        ``special`` tokens in a text get their own id, else they are text like any other.
        """
        parts = [self._cuts.split(text) if special and self._cuts else [text] for text in texts]
        pieces = [[PIECES.findall(part) for part in row[::2]] for row in parts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        self._learn(set(chain.from_iterable(chain.from_iterable(pieces))).difference(self._known))
        encoded = []
        for row, found in zip(parts, pieces):
            data = [b"".join(map(self._known.__getitem__, part)) for part in found]
            names = [self.special[name].to_bytes(4, "little") for name in row[1::2]]
            encoded.append(b"".join(chain.from_iterable(zip_longest(data, names, fillvalue=b""))))
        return encoded

    def decode(self, ids: bytes) -> str:
        """The text of ids as ``encode_all`` gives them; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


def default_vocabulary() -> str:
    """The 50,000-entry vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def load_vocabulary(file: str) -> BytePairs:
    """The vocabulary of a tokenizer file, which every executor must be able to read."""
    with open(file, encoding="utf-8") as lines:
        found = json.load(lines)
    letters, numbers = _byte_letters(), found["model"]["vocab"]
    special = {t["content"]: t["id"] for t in found.get("added_tokens", ())}
    tokens = {n: bytes(letters[c] for c in name) for name, n in numbers.items() if name not in special}
    merges = []
    for pair in found["model"]["merges"]:
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges.append((numbers[left], numbers[right], numbers[left + right]))
    return BytePairs(tokens, Merges(merges), special)


def _groups(texts: Sequence[str | None]) -> Iterator[list[str]]:
    """``texts`` in their order, in groups of bounded length; null as empty text."""
    group, length = [], 0
    for text in texts:
        group.append(text or "")
        length += len(group[-1])
        if length > _TOGETHER:
            yield group
            group, length = [], 0
    yield group


def encode_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None,
                 decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row's whole text: little-endian unsigned 32-bit numbers in one binary value.

    With ``decoded`` also ``text``, as decoded from the ids in the same pass. Null counts as empty
    text, which has no ids. Repeated rows are encoded each, a null ``doc_id`` stays null, other
    columns are ignored, and an empty table gives an empty result.
    """
    file = vocabulary or default_vocabulary()
    names = [("doc_id", pa.int64()), ("ids", pa.binary()), ("text", pa.string())]

    def build():
        pairs = load_vocabulary(file)

        def encode(batch: dict[str, list]) -> dict[str, list]:
            ids = [found for group in _groups(batch["text"]) for found in pairs.encode_all(group)]
            out = {"doc_id": batch["doc_id"], "ids": ids}
            return out | {"text": list(map(pairs.decode, ids))} if decoded else out

        return encode

    chosen = docs.select(docs[f"`{doc_id}`"].cast("bigint").alias("doc_id"), docs[f"`{text}`"].alias("text"))
    return map_batches(chosen, build, pa.schema(names if decoded else names[:2]), _ROWS)


def decode_texts(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``text`` for every row of ``encode_texts``; null ids give empty text."""
    file = vocabulary or default_vocabulary()

    def build():
        pairs = load_vocabulary(file)
        return lambda batch: {**batch, "text": [pairs.decode(ids or b"") for ids in batch["ids"]]}

    return map_batches(encoded.select("doc_id", "ids"), build,
                       pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("text", pa.string())]), _ROWS)


def text_checksums(decoded: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for every row with ``ids`` and decoded ``text``."""
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
