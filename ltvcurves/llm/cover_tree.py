"""Cover trees over small blocks of vectors, and exact inner-product search with two of them."""

from __future__ import annotations

import numpy as np


class CoverTree:
    """A cover tree; every node is centred on a point and holds it again as a child of its own.

    ``points`` are reordered so that a node's points are the rows ``first`` to
    ``last``; ``radius`` is the largest distance from its centre to any of them.
    ``children`` lists each node's children; leaves are single points.
    """

    def __init__(self, points: np.ndarray):
        self.norms = np.linalg.norm(points, axis=1)
        self.center: list[int] = []
        self.radius: list[float] = []
        self.children: list[np.ndarray] = []
        self.first: list[int] = []
        self.last: list[int] = []
        self.order: list[int] = []
        if len(points):
            distance = np.linalg.norm(points - points[0], axis=1)
            self._add(points, 0, np.arange(1, len(points)), distance[1:])
        self.points_of = np.array(self.order, np.int64)
        self.center, self.radius, self.first, self.last = map(np.array, (self.center, self.radius, self.first, self.last))
        self.is_leaf = np.array([len(c) == 0 for c in self.children], bool)

    def _add(self, points: np.ndarray, center: int, members: np.ndarray, distance: np.ndarray) -> int:
        """Add the node that covers ``center`` and ``members``, given their distances to it."""
        node = len(self.center)
        self.center.append(center)
        self.radius.append(float(distance.max(initial=0.0)))
        self.children.append(np.zeros(0, np.int64))
        self.first.append(len(self.order))
        self.last.append(0)
        if len(members) == 0:
            self.order.append(center)
        elif self.radius[node] == 0:  # copies of one vector need no levels between them
            same = [self._add(points, m, members[:0], distance[:0]) for m in (center, *members.tolist())]
            self.children[node] = np.array(same)
        else:
            cover, kids = self.radius[node] / 2, []
            while True:  # centres of children lie further apart than their cover
                near = distance <= cover
                kids.append(self._add(points, center, members[near], distance[near]))
                members = members[~near]
                if len(members) == 0:
                    break
                center, members = int(members[0]), members[1:]
                distance = np.linalg.norm(points[members] - points[center], axis=1)
            self.children[node] = np.array(kids)
        self.last[node] = len(self.order)
        return node

    def expand(self, nodes: np.ndarray) -> np.ndarray:
        """The children of all nodes, leaves as they are."""
        inner = nodes[~self.is_leaf[nodes]]
        return np.concatenate([nodes[self.is_leaf[nodes]], *[self.children[n] for n in inner]])


def top_products(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """For each query the ``k`` rows of ``data`` with the largest inner product, itself left out.

    Returns (query id, data id, product); ties go to the smaller data id. Both
    sides are descended together: a data node is dropped for a whole query node
    when even its best possible product is below the worst k-th score of the
    node's queries.
    """
    if len(queries) == 0 or len(data) == 0:
        return []
    asked, stored = CoverTree(queries), CoverTree(data)
    worst = np.full(len(queries), -np.inf)  # k-th best score so far, in the query tree's order
    best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0), np.zeros(0, np.int64))] * len(queries)

    def bound(node: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Products of the centres, and the most that any two points of the nodes can reach."""
        center, radius = asked.center[node], asked.radius[node]
        product = data[stored.center[others]] @ queries[center]
        reach = stored.radius[others] * (asked.norms[center] + radius) + radius * stored.norms[stored.center[others]]
        return product, product + reach * (1 + 1e-9)

    def visit(node: int, others: np.ndarray) -> None:
        place = asked.first[node]
        while True:
            product, most = bound(node, others)
            kept = most >= worst[place:asked.last[node]].min()
            others, product = others[kept], product[kept]
            if not asked.is_leaf[node]:
                for child in asked.children[node]:
                    visit(child, stored.expand(others))
                return
            leaf = stored.is_leaf[others]
            ids = data_ids[stored.center[others[leaf]]]
            other = ids != query_ids[asked.center[node]]
            keep(place, product[leaf][other], ids[other])
            others = stored.expand(others[~leaf])
            if len(others) == 0:
                return

    def keep(place: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[best[place][0], scores], np.r_[best[place][1], ids]
        if len(scores) > k:
            high = scores >= np.partition(scores, -k)[-k]
            scores, ids = scores[high], ids[high]
        order = np.lexsort((ids, -scores))[:k]
        best[place] = scores[order], ids[order]
        if len(order) == k:
            worst[place] = scores[order[-1]]

    visit(0, np.array([0]))
    return [(int(query_ids[asked.points_of[place]]), int(i), int(s))
            for place, (scores, ids) in enumerate(best) for s, i in zip(scores, ids, strict=True)]
