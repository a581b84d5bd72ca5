"""A ball tree over sparse vectors that finds the largest inner products exactly.

Every node holds the centroid of its documents and the radius of the ball around
it that contains them all, so no document of a node can score more than ``query .
centroid + |query| x radius``.  Balls over thousands of terms are wide, but a
query looks along a few of them only; each node therefore also holds how far its
documents reach beyond the centroid along each term, and the lower bound counts.
The search opens the node with the highest bound first and drops what cannot
reach the best scores found so far.  Bounds are rounded up by more than floating
point can lose; scores are exact integers.
"""

from __future__ import annotations

import heapq

import numpy as np

LEAF = 256
SLACK = 1e-9  # relative error granted to sums of floating point numbers, of which every term is positive


class SparseRows:
    """Documents as runs of (term, value), none of them empty."""

    def __init__(self, terms: np.ndarray, values: np.ndarray, lengths: np.ndarray):
        self.terms, self.values, self.lengths = terms, values, lengths
        self.first = np.cumsum(lengths) - lengths

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.lengths[rows]
        at = np.repeat(self.first[rows] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        return SparseRows(self.terms[at], self.values[at], lengths)

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * vector[self.terms], self.first)


class BallTree:
    """Documents with positive integer ``values``; a score is the sum of ``weight x value`` over a query's terms.

    For the bounds, the root of a term's weight goes to the documents and the
    other root to the query, which keeps frequent terms from widening the balls.
    """

    def __init__(self, docs: SparseRows, weights: np.ndarray, leaf: int = LEAF):
        self.terms, local = np.unique(docs.terms, return_inverse=True)
        self.weights = weights[self.terms]
        self.roots = np.sqrt(self.weights.astype("f8"))
        self.docs = SparseRows(local, docs.values, docs.lengths)
        # of each node: its terms, the centroid and the reach beyond it along them, the radius
        self.balls: list[tuple[np.ndarray, np.ndarray, np.ndarray, float]] = []
        self.below: list[tuple[int, int] | None] = []  # children of each node
        self.leaves: dict[int, tuple[np.ndarray, SparseRows]] = {}
        points = SparseRows(local, docs.values * self.roots[local], docs.lengths)
        self._grow(np.arange(len(docs.lengths)), points, np.add.reduceat(points.values ** 2, points.first), leaf)

    def _grow(self, rows: np.ndarray, points: SparseRows, squares: np.ndarray, leaf: int) -> None:
        todo = [(rows, None)]
        while todo:
            rows, above = todo.pop()
            node = len(self.balls)
            if above is not None:
                self.below[above] = (*(self.below[above] or ()), node)
            own, size = points.take(rows), squares[rows]
            centre = np.bincount(own.terms, own.values, len(self.terms)) / len(rows)
            distance = self._distances(own, size, centre)
            used = np.flatnonzero(centre)
            highest = np.zeros(len(self.terms))
            np.maximum.at(highest, own.terms, own.values)
            self.balls.append((used, centre[used], (highest - centre)[used], float(np.sqrt(distance.max()))))
            self.below.append(None)
            if len(rows) <= leaf:
                self.leaves[node] = rows, self.docs.take(rows)
                continue
            # halves lie around two documents that are far apart; ties fall to either side
            one = self._distances(own, size, self._dense(own, int(distance.argmax())))
            other = self._distances(own, size, self._dense(own, int(one.argmax())))
            order = np.argsort(one - other, kind="stable")
            todo += [(rows[order[len(rows) // 2:]], node), (rows[order[:len(rows) // 2]], node)]

    def _dense(self, rows: SparseRows, row: int) -> np.ndarray:
        vector = np.zeros(len(self.terms))
        at = slice(rows.first[row], rows.first[row] + rows.lengths[row])
        vector[rows.terms[at]] = rows.values[at]
        return vector

    @staticmethod
    def _distances(rows: SparseRows, squares: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Squared distances to a vector, rounded up."""
        size = squares + vector @ vector
        return np.maximum(size - 2 * rows.dot(vector), 0) + SLACK * size

    def search(self, query: np.ndarray, least: int, k: int) -> list[tuple[int, int]]:
        """(document, score) of all that could be among the ``k`` best scores from ``least`` on, ties included."""
        at = np.flatnonzero(np.isin(self.terms, query, assume_unique=True))
        if not len(at):
            return []
        weight = np.zeros(len(self.terms), "i8")
        weight[at] = self.weights[at]
        length = float(np.sqrt(self.weights[at].sum()))

        def bound(node: int) -> float:
            terms, centre, reach, radius = self.balls[node]
            i = np.minimum(np.searchsorted(terms, at), len(terms) - 1)
            asked = self.roots[at] * (terms[i] == at)
            return (float(asked @ centre[i]) + min(length * radius, float(asked @ reach[i]))) * (1 + SLACK) + 1

        found: list[tuple[int, int]] = []
        best: list[int] = []  # the k highest scores so far
        queue = [(-bound(0), 0)]
        while queue:
            highest, node = heapq.heappop(queue)
            if -highest < least:
                break
            if node not in self.leaves:
                for child in self.below[node]:
                    if (most := bound(child)) >= least:
                        heapq.heappush(queue, (-most, child))
                continue
            rows, docs = self.leaves[node]
            scores = docs.dot(weight)
            for i in np.flatnonzero(scores >= least).tolist():
                score = int(scores[i])
                if score < least:
                    continue
                found.append((int(rows[i]), score))
                heapq.heappush(best, score)
                if len(best) > k:
                    heapq.heappop(best)
                if len(best) == k:
                    least = max(least, best[0])
        return [(row, score) for row, score in found if score >= least]
