"""Nearest entry of a small table for many vectors, without comparing them all.

A few entries of a node are its split points; each other entry belongs to the
split point nearest to it, whose entries form a subtree. A node keeps, for each
pair of split point and subtree, the range of distances between them. A query
measures its distance to the split points; a subtree that by some range must lie
farther away than the best entry so far is left out for good.

Coordinates are integers, and integers decide which entry is nearest. Ranges are
compared as floats with a margin above their rounding error, so that an entry at
the same distance as the best one is never left out; ties go to the lower index.
"""

from __future__ import annotations

import numpy as np

MARGIN = 1e-9


def distances(vectors: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Squared distances of ``vectors`` to one entry."""
    apart = vectors - entry
    return np.einsum("ij,ij->i", apart, apart)


class NeighbourTree:
    """A node over ``entries`` (rows of integers) with the given ``index`` of each."""

    def __init__(self, entries: np.ndarray, index: np.ndarray | None = None, splits: int = 8):
        index = np.arange(len(entries)) if index is None else index
        self.splits = self._spread(entries, splits)
        self.index, self.entries = index[self.splits], entries[self.splits]
        rest = np.setdiff1d(np.arange(len(entries)), self.splits)
        apart = np.array([distances(entries[rest], split) for split in self.entries]).reshape(len(self.splits), -1)
        owner = apart.argmin(axis=0) if len(rest) else np.zeros(0, np.int64)
        self.children = []
        for at in np.unique(owner):
            roots = np.sqrt(apart[:, owner == at])
            child = NeighbourTree(entries[rest[owner == at]], index[rest[owner == at]], splits)
            self.children.append((roots.min(axis=1) * (1 - MARGIN), roots.max(axis=1) * (1 + MARGIN), child))

    @staticmethod
    def _spread(entries: np.ndarray, count: int) -> np.ndarray:
        """Split points far from each other: each is the entry farthest from those before it."""
        chosen, gap = [0], distances(entries, entries[0])
        while len(chosen) < min(count, len(entries)):
            gap[chosen] = -1
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, distances(entries, entries[chosen[-1]]))
        return np.array(chosen)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each vector, and the squared distance."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        found = np.full(len(vectors), np.iinfo(np.int64).max)
        self._search(vectors, np.arange(len(vectors)), found, best)
        return found, best

    def _search(self, vectors: np.ndarray, rows: np.ndarray, found: np.ndarray, best: np.ndarray) -> None:
        here = vectors[rows]
        apart = np.array([distances(here, entry) for entry in self.entries])
        for index, gap in zip(self.index, apart, strict=True):
            nearer = (gap < best[rows]) | ((gap == best[rows]) & (index < found[rows]))
            best[rows[nearer]], found[rows[nearer]] = gap[nearer], index
        roots = np.sqrt(apart)
        for low, high, child in self.children:
            reach = np.sqrt(best[rows]) * (1 + MARGIN)
            far = np.maximum(roots * (1 - MARGIN) - high[:, None], low[:, None] - roots * (1 + MARGIN)).max(axis=0) > reach
            if not far.all():
                child._search(vectors, rows[~far], found, best)
