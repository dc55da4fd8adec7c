"""A cover tree for searching the largest inner products.

Points get one more component that makes them all equally long. Inner products
with a query that has zero there stay as they are, and a point near another has
nearly the same product with any query. Each node of the tree is one point; all
points below it lie within its covering radius, which at least halves from one
level to the next. A query's product with a node, plus or minus its own length
times the radius, thus bounds the products of everything below.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np

#: Components are whole numbers; products up to this size are exact.
LARGEST = float(1 << 52)
_SLACK = 1e-6  # for rounding of radii and lengths


class CoverTree:
    """A tree over the rows of ``points``, which hold whole numbers."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.radius = np.zeros(len(points))
        self.below = [np.array([], int)] * len(points)
        if len(points) > 1:
            self._build()
        self.inner = np.array([len(nodes) > 0 for nodes in self.below], bool)

    def _build(self) -> None:
        squares = np.einsum("ij,ij->i", self.points, self.points)
        longest = squares.max()
        spare = np.sqrt(longest - squares)
        apart = longest - self.points @ self.points.T - np.outer(spare, spare)
        apart = np.sqrt(np.maximum(2 * apart, 0, out=apart), out=apart)
        slack = _SLACK * longest**0.5
        todo = [(0, np.arange(1, len(self.points)))]
        while todo:
            node, members = todo.pop()
            distances = apart[node, members]
            radius = distances.max()
            self.radius[node] = radius + slack
            nodes: list[int] = []
            while len(members):
                if radius <= slack:  # copies of the node
                    nodes += members.tolist()
                    break
                radius /= 2
                near = distances <= radius
                far, members, distances = members[~near], members[near], distances[near]
                while len(far):
                    centre, far = int(far[0]), far[1:]
                    nodes.append(centre)
                    close = apart[centre, far] <= radius
                    if close.any():
                        todo.append((centre, far[close]))
                        far = far[~close]
            self.below[node] = np.array(nodes)

    def visit(
        self,
        queries: np.ndarray,
        limits: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
        take: Callable[[np.ndarray, np.ndarray, np.ndarray], None],
    ) -> None:
        """Show each query all points whose products may lie within its limits.

        ``limits`` gives the least and the greatest product that the numbered
        queries still look for; ``take`` gets query numbers, point numbers and
        the matrix of their exact products, and may narrow the limits. The
        node that promises the largest product for any query comes first; nodes
        outside the limits of all queries are skipped with all below them.
        """
        if not len(self.points) or not len(queries):
            return
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries)) * (1 + _SLACK)

        def add(asking: np.ndarray, nodes: np.ndarray) -> None:
            scores = queries[asking] @ self.points[nodes].T
            take(asking, nodes, scores)
            inner = self.inner[nodes]
            nodes, scores = nodes[inner], scores[:, inner]
            reach = np.outer(lengths[asking], self.radius[nodes])
            low, high = limits(asking)
            wanted = (scores + reach >= low[:, None]) & (scores - reach <= high[:, None])
            for i in np.flatnonzero(wanted.any(axis=0)):
                some = wanted[:, i]
                best = scores[some, i] + reach[some, i]
                heapq.heappush(heap, (-best.max(), int(nodes[i]), asking[some], best))

        heap: list[tuple[float, int, np.ndarray, np.ndarray]] = []
        add(np.arange(len(queries)), np.array([0]))
        while heap:
            _, node, asking, best = heapq.heappop(heap)
            asking = asking[best >= limits(asking)[0]]
            if len(asking):
                add(asking, self.below[node])
