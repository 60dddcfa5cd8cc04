"""A cover tree that finds the greatest inner products with a vector exactly."""

from __future__ import annotations

import numpy as np

# Rows of a node that is not divided further, and nodes looked at together.
LEAF = 64
WAVE = 256
# Sums of products up to this size are exact in floating point.
EXACT = 2.0**53


def augmented(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component that gives all of them the norm ``longest``.

    Among vectors of one norm, those nearest to a query are those with the
    greatest inner products.
    """
    vectors = vectors.astype(float)
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((points**2).sum(axis=1) + (point**2).sum() - 2 * points @ point, 0))


def centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Index of a centre for each point, none further away than ``radius``; centres lie further apart."""
    squares = (points**2).sum(axis=1)
    nearest, centre, new = np.full(len(points), np.inf), np.zeros(len(points), int), 0
    while nearest[new] > radius**2:
        distance = squares + squares[new] - 2 * points @ points[new]
        distance[new] = 0
        closer = distance < nearest
        nearest[closer], centre[closer] = distance[closer], new
        new = int(nearest.argmax())
    return centre


class CoverTree:
    """Integer vectors in nested balls whose radii are halved from level to level.

    Every node has a centre and a covering radius, the distance to the furthest
    row below it. Rows are in the order of the leaves, so those of a node are a
    slice; so are its children among the nodes.
    """

    def __init__(self, vectors: np.ndarray, ranks: np.ndarray):
        """``ranks`` order the rows among equal products."""
        self.longest = float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max(initial=0)))
        points = augmented(vectors, self.longest)
        order = np.arange(len(vectors))
        nodes = [(0, len(vectors), points[0])]
        self.radius, self.children = [], []
        for start, end, middle in nodes:  # grows while it is read
            own = order[start:end].copy()
            radius = float(distances(points[own], middle).max())
            self.radius.append(radius)
            first = len(nodes)
            if end - start > LEAF and (group := centres(points[own], radius / 2)).any():
                by_group = np.argsort(group, kind="stable")
                order[start:end] = own[by_group]
                heads, starts = np.unique(group[by_group], return_index=True)
                ends = [*starts[1:], end - start]
                nodes += [(start + a, start + b, points[own[h]]) for h, a, b in zip(heads, starts, ends, strict=True)]
            self.children.append((first, len(nodes)))
        self.rows = np.array([node[:2] for node in nodes])
        self.children = np.array(self.children)
        self.radius = np.array(self.radius)
        self.centre = np.array([node[2][:-1] for node in nodes])
        self.order, self.ranks = order, ranks[order]
        self.vectors = vectors[order]

    def bounds(self, query: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product with the query that rows below each node can have."""
        whole = (query.astype(float) ** 2).sum() + self.longest**2
        distance = np.sqrt(np.maximum(whole - 2 * self.centre[nodes] @ query.astype(float), 0))
        slack = 1e-6 * (whole + 1)
        low, high = distance + self.radius[nodes], np.maximum(distance - self.radius[nodes], 0)
        return (whole - low**2) / 2 - slack, (whole - high**2) / 2 + slack

    def products(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products."""
        if self.longest * np.sqrt((query.astype(float) ** 2).sum()) < EXACT:
            return (self.vectors[rows].astype(float) @ query.astype(float)).astype(np.int64)
        return (self.vectors[rows].astype(object) @ query.astype(object)).astype(np.int64)

    def best(self, query: np.ndarray, allowed: np.ndarray, low: list[int], high: list[int], k: int) -> list[list[tuple[int, int]]]:
        """For each window from ``low`` to ``high``, the ``k`` greatest products in it, with their rows.

        Nodes with the greatest bounds are opened first. Those whose products all
        lie outside every window, or below what its best ``k`` have reached, are
        left out; rows of leaves are verified one by one. ``allowed`` marks the rows
        that count, in the order given to the tree.
        """
        allowed = allowed[self.order]
        least, most = np.array(low, float), np.array(high, float)
        found = [(np.zeros(0, np.int64), np.zeros(0, int)) for _ in low]
        nodes = np.array([0])
        lower, upper = self.bounds(query, nodes)
        while True:
            wanted = ((upper[:, None] >= least) & (lower[:, None] <= most) & (least <= most)).any(axis=1)
            nodes, lower, upper = nodes[wanted], lower[wanted], upper[wanted]
            if not len(nodes):
                break
            first = np.argpartition(-upper, WAVE)[:WAVE] if len(nodes) > WAVE else np.arange(len(nodes))
            opened = nodes[first]
            nodes, lower, upper = (np.delete(x, first) for x in (nodes, lower, upper))
            ends = self.children[opened]
            inner = ends[:, 0] < ends[:, 1]
            if inner.any():
                new = np.concatenate([np.arange(a, b) for a, b in ends[inner]])
                bounds = self.bounds(query, new)
                nodes, lower, upper = (np.concatenate(x) for x in ((nodes, new), (lower, bounds[0]), (upper, bounds[1])))
            if inner.all():
                continue
            rows = np.concatenate([np.arange(a, b) for a, b in self.rows[opened[~inner]]])
            rows = rows[allowed[rows]]
            products = self.products(query, rows)
            for i, (known, at) in enumerate(found):
                inside = (products >= low[i]) & (products <= high[i])
                known, at = np.concatenate([known, products[inside]]), np.concatenate([at, rows[inside]])
                top = np.lexsort([self.ranks[at], -known])[:k]
                found[i] = known[top], at[top]
                if len(top) == k:
                    least[i] = known[top[-1]]
        return [list(zip(known.tolist(), self.order[at].tolist(), strict=True)) for known, at in found]
