"""The best candidates of many rows at once, kept while candidates arrive in pieces."""

from __future__ import annotations

import numpy as np


def places(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the true elements of a matrix; for few of them, ``np.nonzero`` takes ten times
    as long."""
    return np.divmod(np.flatnonzero(marks), max(1, marks.shape[1]))


class BestScores:
    """The ``k`` best candidates of each row: the highest scores, the smaller id first on ties.

    ``scores`` and ``ids`` have a line per row, best first.  A place without a candidate has the
    lowest score; ``found`` tells how many places of each row are taken.
    """

    def __init__(self, rows: int, k: int, dtype=np.float64):
        self.lowest = -np.inf if np.issubdtype(dtype, np.floating) else -(1 << 62)
        self.scores = np.full((rows, k), self.lowest, dtype)
        self.ids = np.full((rows, k), np.iinfo(np.int64).max)
        self.k = k

    def least(self, rows=slice(None)) -> np.ndarray:
        """The score that a new candidate of each row has to reach."""
        return self.scores[rows, -1]

    def found(self) -> np.ndarray:
        return (self.scores > self.lowest).sum(axis=1)

    def add(self, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray | None = None,
            allowed: np.ndarray | None = None) -> None:
        """Offer candidates ``ids`` with a line of ``scores`` for each of ``rows`` (all if not given).

        ``allowed`` marks which of them count.
        """
        if not self.k or not scores.size:
            return
        rows = np.arange(len(self.scores)) if rows is None else rows
        enters = scores >= self.scores[rows, -1][:, None]
        if allowed is not None:
            enters &= allowed
        line, column = places(enters)
        self.add_pairs(rows[line], ids[column], scores[line, column])

    def add_pairs(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer single candidates: each of ``ids`` with its score to the row beside it."""
        least = self.scores[rows, -1]
        new = (scores > least) | ((scores == least) & (ids < self.ids[rows, -1]))
        if not new.any():
            return
        score, own = scores[new], ids[new]
        target, line = np.unique(rows[new], return_inverse=True)
        line = np.concatenate([np.repeat(np.arange(len(target)), self.k), line])
        score = np.concatenate([self.scores[target].ravel(), score])
        own = np.concatenate([self.ids[target].ravel(), own])
        order = np.lexsort((own, -score, line))
        starts = np.searchsorted(line[order], np.arange(len(target)))
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[target], self.ids[target] = score[best], own[best]
