"""Token counts per section, from one encoding of each whole document.

Encoding sections one by one counts differently from encoding the document, as tokens cross
section borders. Here the document is encoded once, each token's character span follows from
the bytes it stands for, and the spans are joined to the sections' intervals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesweek.llm.frames import map_batches
from salesweek.llm.tokens import default_ranks, load_encoding, token_ids

SCHEMA = pa.schema([("doc_id", pa.int64()), ("field", pa.string()), ("section", pa.int64()),
                    ("start", pa.int64()), ("chars", pa.int64()), ("tokens", pa.int64())])


def section_bounds(fields: Sequence[str]) -> list[tuple[int, int, int]]:
    """(field, section, first character) of each line of the fields, joined by line feeds."""
    bounds, at = [], 0
    for number, field in enumerate(fields):
        for section, line in enumerate(field.split("\n")):
            bounds.append((number, section, at))
            at += len(line) + 1
    return bounds


def count_section_tokens(docs: DataFrame, doc_id: str = "doc_id", fields: Sequence[str] = ("text",),
                         ranks_file: str | None = None) -> DataFrame:
    """Tokens of every section of every document.

    A document is its fields joined by line feeds; its sections are the fields' lines. A token
    that crosses a border belongs to the section of its first character, and a line feed to the
    section that it ends, so a document's counts add up to the tokens of its whole text. Null
    fields count as empty, and an empty section has a row of its own.

    Returns ``doc_id``, ``field``, ``section`` (from 0 in each field), ``start`` (character in the
    document), ``chars`` (with the line feed) and ``tokens``.
    """
    ranks_file = ranks_file or default_ranks()
    fields = list(fields)

    def build():
        encoding = load_encoding(ranks_file)
        size = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])

        def count(batch: dict[str, list]) -> dict[str, list]:
            out: dict[str, list] = {name: [] for name in SCHEMA.names}
            for key, *values in zip(batch["id"], *(batch[f"field_{i}"] for i in range(len(fields)))):
                values = [v or "" for v in values]
                text = "\n".join(values)
                ids = np.array(token_ids(encoding, text), np.int64)
                data = np.frombuffer(text.encode(), np.uint8)
                # Bytes 10xxxxxx continue a character; a token starts in the character of its first byte.
                char_of_byte = np.cumsum((data & 0xC0) != 0x80) - 1
                starts = char_of_byte[np.cumsum(size[ids]) - size[ids]]
                number, section, first = map(list, zip(*section_bounds(values)))
                edges = np.array([*first, len(text)])
                out["tokens"] += np.diff(np.searchsorted(starts, edges)).tolist()
                out["chars"] += np.diff(edges).tolist()
                out["doc_id"] += [key] * len(first)
                out["field"] += [fields[n] for n in number]
                out["section"] += section
                out["start"] += first
            return out

        return count

    chosen = docs.select(docs[doc_id].cast("bigint").alias("id"),
                         *[docs[f].alias(f"field_{i}") for i, f in enumerate(fields)])
    return map_batches(chosen, build, SCHEMA)
