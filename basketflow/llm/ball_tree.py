"""A ball tree that finds the rows with the largest sums over chosen columns."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

LEAF_ROWS = 64
# Share by which bounds are raised, far more than floating point sums can be off.
_SLACK = 1e-9


class BallTree:
    """Rows of whole numbers below 2**53, split in halves down to small leaves.

    Every node knows its rows' mean and the radius of a ball around it that holds
    them. For a query that sums up ``k`` columns, no row of the ball exceeds
    the mean's sum by more than the root of ``k`` times the radius.
    """

    def __init__(self, rows: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        self.rows, self.order = rows, np.arange(len(rows))
        self._squares = np.einsum("ij,ij->i", rows, rows)
        self._leaf_rows = leaf_rows
        self._parts: list[tuple[int, int]] = []
        self._children: list[tuple[int, int] | None] = []
        centers, radii = [], []
        waiting = [(0, len(rows))] if len(rows) else []
        while waiting:
            first, last = waiting.pop()
            center, radius, halves = self._node(first, last)
            centers.append(center)
            radii.append(radius)
            self._parts.append((first, last))
            self._children.append(None)
            waiting += halves
        self._centers, self._radii = np.array(centers), np.array(radii)
        numbers = {part: i for i, part in enumerate(self._parts)}
        for i, (first, last) in enumerate(self._parts):
            if last - first > leaf_rows:
                middle = (first + last) // 2
                self._children[i] = numbers[first, middle], numbers[middle, last]

    def _node(self, first: int, last: int) -> tuple[np.ndarray, float, list[tuple[int, int]]]:
        part, squares = self.rows[first:last], self._squares[first:last]
        center = part.mean(axis=0)
        own = center @ center
        away = squares - 2 * (part @ center) + own
        radius = np.sqrt(max(away.max(), 0) + _SLACK * (squares.max() + own))
        if last - first <= self._leaf_rows:
            return center, radius, []
        # Split across the line from one outermost row to the row farthest from that.
        one = part[away.argmax()]
        other = part[(squares - 2 * (part @ one)).argmax()]
        middle = (first + last) // 2
        order = np.argpartition(part @ (other - one), middle - first)
        for values in (self.rows, self.order, self._squares):
            values[first:last] = values[first:last][order]
        return center, radius, [(first, middle), (middle, last)]

    def leaves(self, columns: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Leaves with the highest bound first: the bound, row numbers and exact sums over ``columns``.

        No row of this or a later leaf has a larger sum than the bound, so a
        caller stops as soon as that is below what it already has.
        """
        if not self._parts:
            return
        bounds = self._centers[:, columns].sum(axis=1) + np.sqrt(len(columns)) * self._radii
        bounds = bounds * (1 + _SLACK) + 1
        best = [(-bounds[0], 0)]
        while best:
            bound, node = heapq.heappop(best)
            halves = self._children[node]
            if halves is None:
                part = slice(*self._parts[node])
                yield -bound, self.order[part], self.rows[part][:, columns].astype(np.int64).sum(axis=1)
            else:
                for half in halves:
                    heapq.heappush(best, (max(bound, -bounds[half]), half))
