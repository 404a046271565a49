"""An R-tree over integer vectors, packed by sort-tile-recursive, for searches by inner product."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np

#: Vectors of a page, and nodes below a node.
PAGE, FANOUT = 64, 8
#: Coordinates that tiles are cut by.
_TILED = 3


def tile_order(vectors: np.ndarray, page: int = PAGE) -> np.ndarray:
    """Order of the rows in which every ``page`` rows lie close together.

    Rows are sorted by the coordinate that varies most and cut into slabs; each slab is sorted and
    cut by the next coordinate, and so on.
    """
    axes = np.argsort(-vectors.var(axis=0), kind="stable")[:_TILED]

    def tiled(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        rows = rows[np.argsort(vectors[rows, axes[depth]], kind="stable")]
        pages = -(-len(rows) // page)
        if depth == len(axes) - 1 or pages < 2:
            return [rows]
        slab = page * -(-pages // round(pages ** (1 / (len(axes) - depth)) + 0.5))
        return [part for at in range(0, len(rows), slab) for part in tiled(rows[at:at + slab], depth + 1)]

    return np.concatenate(tiled(np.arange(len(vectors)), 0)) if vectors.size else np.arange(len(vectors))


class VectorTree:
    """Bounding boxes over vectors that lie in tile order; level 0 bounds pages, the last level is the root."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        starts = np.arange(0, len(vectors), PAGE)
        low, high = np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts)
        lows, highs, self._first = [low], [high], [0]
        while len(low) > 1:
            starts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self._first.append(self._first[-1] + len(lows[-1]))
            lows.append(low)
            highs.append(high)
        self._low, self._high = np.concatenate(lows), np.concatenate(highs)

    def intervals(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest inner product that each box allows with each query: the sums over its coordinates."""
        above, below = np.maximum(queries, 0), np.minimum(queries, 0)
        return above @ self._low.T + below @ self._high.T, above @ self._high.T + below @ self._low.T

    def best(self, query: np.ndarray, lowest: np.ndarray, highest: np.ndarray, usable: np.ndarray,
             windows: list[tuple[float, float]], k: int, ids: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each window of scores, the ``k`` best ``usable`` rows in it as (score, id), ties by smaller id.

        ``lowest`` and ``highest`` are the query's ``intervals``. Boxes wait in a queue, the one with
        the highest possible score first. A box is left out if it lies outside every window, or
        strictly below the k-th score that every window it touches already has.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        least = [low for low, _ in windows]
        top = len(self._first) - 1
        queue = [(-highest[self._first[top]], top, 0)]
        heapify(queue)
        while queue and -queue[0][0] >= min(least):
            bound, level, node = heappop(queue)
            box = lowest[self._first[level] + node]
            if not any(-bound >= low and box <= high for low, (_, high) in zip(least, windows)):
                continue
            if level:
                first = self._first[level - 1]
                for child in range(first + node * FANOUT, min(first + (node + 1) * FANOUT, self._first[level])):
                    heappush(queue, (-highest[child], level - 1, child - first))
                continue
            page = slice(node * PAGE, (node + 1) * PAGE)
            scores = self.vectors[page] @ query
            for n, (_, high) in enumerate(windows):
                rows = np.flatnonzero(usable[page] & (scores >= least[n]) & (scores <= high))
                if len(rows):
                    more = zip((-scores[rows]).tolist(), ids[page][rows].tolist())
                    found[n] = sorted([*found[n], *more])[:k]
                    if len(found[n]) == k:
                        least[n] = -found[n][-1][0]
        return [[(int(-score), row) for score, row in rows] for rows in found]
