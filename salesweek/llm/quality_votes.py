"""Text quality by the votes of the most similar labelled documents.

A text is described by its byte trigrams and by how often a word repeats the one before it. A
singular value decomposition of a labelled sample turns these counts into latent vectors. The
labelled vectors are broadcast, every document is compared with all of them by exact cosine
products in blocks, and the nearest vote for their label, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesweek.llm.frames import map_batches
from salesweek.llm.labels import labelled_sample

#: Labelled documents that are broadcast; more are sampled down to about so many.
MOST_LABELLED = 4_000
_BITS = 10
DIMENSIONS = 32
NEIGHBOURS = 15
#: Similarities are raised to this power before they weigh votes.
SHARPNESS = 8
_BLOCK = 256


def term_shares(text: str) -> np.ndarray:
    """Square roots of the shares of the text's hashed trigrams; the last place counts repeated words."""
    data = np.frombuffer(b" %b  " % text.encode(), np.uint8).astype(np.uint32)
    mixed = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    counts = np.bincount(mixed >> np.uint32(32 - _BITS), minlength=(1 << _BITS) + 1).astype(np.float32)
    words = text.split()
    counts[-1] = len(text) / max(1, len(words)) * sum(map(eq, words, words[1:]))
    return np.sqrt(counts / counts.sum())


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Voters:
    """Latent vectors of labelled documents, and the projection that makes them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: list[str]) -> list[float]:
        """Share of label 1 among each text's weighted neighbours."""
        out: list[float] = []
        for at in range(0, len(texts), _BLOCK):
            shares = np.stack([term_shares(t) for t in texts[at:at + _BLOCK]])
            cosines = _unit(shares @ self.projection) @ self.vectors.T
            near = min(NEIGHBOURS, len(self.labels))
            chosen = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            weights = np.clip(np.take_along_axis(cosines, chosen, 1), 1e-3, 1) ** SHARPNESS
            out += np.clip((weights * self.labels[chosen]).sum(1) / weights.sum(1), 0, 1).tolist()
        return out


def learn_voters(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 label: str = "quality", most: int = MOST_LABELLED) -> Voters | None:
    """Voters from about ``most`` labelled documents at most; none without labelled documents."""
    sample = labelled_sample(docs, labels, doc_id, text, label, most)

    def build():
        return lambda batch: {"terms": [term_shares(t or "").tobytes() for t in batch["text"]], "label": batch["label"]}

    rows = map_batches(sample, build, pa.schema([("terms", pa.binary()), ("label", pa.int64())])).collect()
    if not rows:
        return None
    rows.sort()
    terms = np.stack([np.frombuffer(r["terms"], np.float32) for r in rows])
    _, vectors = np.linalg.eigh(terms.T @ terms)
    projection = np.ascontiguousarray(vectors[:, -DIMENSIONS:])
    return Voters(projection, _unit(terms @ projection), np.array([r["label"] for r in rows], np.float32))


def score_quality(docs: DataFrame, voters: Voters | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row; higher means that label 1 is likelier.

    Null counts as empty text, which is scored like any other. Without voters all score 0.5.
    """
    chosen = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].alias("text"))
    if voters is None:
        return chosen.select("doc_id", F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def build():
        return lambda batch: {"doc_id": batch["doc_id"], "score": shared.value.scores([t or "" for t in batch["text"]])}

    return map_batches(chosen, build, pa.schema([("doc_id", pa.int64()), ("score", pa.float64())]))
