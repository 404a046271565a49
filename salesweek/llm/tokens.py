"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache
from itertools import pairwise

import tiktoken

from salesweek.llm.byte_pairs import BytePairs, Merges

#: How the vocabulary's texts are cut before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space from which on ``tiktoken`` may fail; it does at about 1,000,000 characters.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")
#: Marks the end of a text in web documents; the vocabulary has one id for it, outside the ranks.
END_OF_TEXT = {"<|endoftext|>": 50256}


def default_ranks() -> str:
    """The 50,000-entry vocabulary's rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file, which every executor must be able to read."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def _halves(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two tokens that merge into ``token``."""
    parts = [token[n:n + 1] for n in range(len(token))]
    while len(parts) > 2:
        _, at = min((ranks.get(a + b, len(ranks)), n) for n, (a, b) in enumerate(pairwise(parts)))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


@lru_cache(maxsize=1)
def _without_limits(encoding: tiktoken.Encoding) -> BytePairs:
    """The same vocabulary for texts that ``tiktoken`` can't cut."""
    ranks = {token: encoding.encode_single_token(token) for token in encoding.token_byte_values()}
    merges = [(*(ranks[half] for half in _halves(token, ranks)), number)
              for token, number in sorted(ranks.items(), key=lambda r: r[1]) if len(token) > 1]
    return BytePairs({number: token for token, number in ranks.items()}, Merges(merges), END_OF_TEXT)


def token_ids(encoding: tiktoken.Encoding, text: str, special: bool = False) -> array:
    """Ids as unsigned 32-bit numbers. Strings of special tokens get their own id if ``special``, else they are text."""
    if len(text) > LONG_SPACE and _LONG_SPACE.search(text):
        return array("I", _without_limits(encoding).encode_all([text], special)[0])
    return array("I", encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text))
