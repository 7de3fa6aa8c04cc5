"""Cover trees for the largest inner products.

Each vector gets one more component that brings all to the same length. The
inner product with a query then depends on the distance alone, and the radius
that covers all vectors below a node bounds their inner products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

LEAF = 16
STEP = 64
SLACK = 1e-9


def _squares(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances between two sets of vectors of one length."""
    return np.maximum((some**2).sum(1)[:, None] + (others**2).sum(1) - 2 * some @ others.T, 0)


def _covered(points: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Deal the points into groups, each within ``radius`` of its first one."""
    free = np.ones(len(points), bool)
    for start in range(0, len(points), STEP):
        centres = start + np.flatnonzero(free[start : start + STEP])
        if not len(centres):
            continue
        near = _squares(points[centres], points) <= radius**2
        for row, centre in zip(near, centres, strict=True):
            if free[centre]:
                row[centre] = True
                row &= free
                free &= ~row
                yield np.concatenate(([centre], np.flatnonzero(row & (np.arange(len(row)) != centre))))


@dataclass
class CoverTree:
    """Vectors with ids and labels below nodes whose radii halve at least from
    level to level. Each node holds the vectors that are alone within reach."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    length: float = 0.0
    centres: np.ndarray = field(default_factory=lambda: np.zeros((1, 0)))
    radii: np.ndarray = field(default_factory=lambda: np.zeros(1))
    below: list[tuple[slice, slice]] = field(default_factory=list)

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        norms = (vectors**2).sum(1)
        length = float(norms.max())
        points = np.column_stack([vectors, np.sqrt(length - norms)])
        waiting, held, below, radii = [np.arange(len(points))], [], [], []
        placed = 0
        for group in waiting:  # grows while it is read, so a node's children lie side by side
            radius = float(np.sqrt(_squares(points[group[:1]], points[group]).max()))
            own, first = group, len(waiting)
            if len(group) > LEAF and radius > 0:
                parts = [group[part] for part in _covered(points[group], radius / 2)]
                own = np.array([part[0] for part in parts if len(part) == 1], int)
                waiting.extend(part for part in parts if len(part) > 1)
            held.append(own)
            radii.append(radius)
            below.append((slice(placed, placed + len(own)), slice(first, len(waiting))))
            placed += len(own)
        order = np.concatenate(held)
        centres = vectors[[group[0] for group in waiting]]
        return cls(ids[order], labels[order], vectors[order], length, centres, np.array(radii), below)

    def search(
        self, query: np.ndarray, wanted: np.ndarray, top: int, low: float = -np.inf, high: float = np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``top`` largest inner products from ``low`` to
        ``high`` among the ``wanted`` vectors, ties by smaller id.

        Nodes are visited by what their vectors can reach at most. Those wholly
        outside the range, or below what has been found, are passed over.
        """
        ids, scores, least = np.zeros(0, np.int64), np.zeros(0), low
        total = float((query**2).sum()) + self.length
        heap = [(-np.inf, 0)]
        while heap and -heap[0][0] >= least:
            own, children = self.below[heapq.heappop(heap)[1]]
            found = self.vectors[own] @ query
            fits = wanted[own] & (found >= least) & (found <= high)
            if fits.any():
                ids, scores = np.concatenate([ids, self.ids[own][fits]]), np.concatenate([scores, found[fits]])
                best = np.lexsort((ids, -scores))[:top]
                ids, scores = ids[best], scores[best]
                if len(best) == top:
                    least = max(least, scores[-1])
            away = np.sqrt(np.maximum(total - 2 * (self.centres[children] @ query), 0))
            radii = self.radii[children]
            most = (total - np.maximum(away - radii, 0) ** 2) / 2 + SLACK * total
            fewest = (total - (away + radii) ** 2) / 2 - SLACK * total
            for child in np.flatnonzero((most >= least) & (fewest <= high)):
                heapq.heappush(heap, (-min(most[child], high), children.start + int(child)))
        return ids, scores
