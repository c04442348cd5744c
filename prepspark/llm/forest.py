"""A random-projection forest that stores only its hyperplanes, so it is small enough to ship with every task."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RandomProjectionForest:
    """Internal node i routes x to `children[i][normals[i] @ x > offsets[i]]`. A negative node encodes leaf `~node`.

    Leaves are numbered left to right across all trees. `shares` holds the fraction of training points in each leaf.
    """

    roots: list[int]
    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, leaf_points: float, seed: int
    ) -> RandomProjectionForest:
        """Bisect each node along the line through two random points until its points fit in a leaf or are identical."""
        rng = np.random.default_rng(seed)
        roots = [0] * trees
        normals = []
        offsets = []
        children = []
        leaf_fractions = []
        stack = [
            (np.arange(len(points)), roots, tree) for tree in reversed(range(trees))
        ]
        while stack:
            indices, parent_links, slot = stack.pop()
            split = (
                _random_split(points[indices], rng)
                if len(indices) > leaf_points
                else None
            )
            if split is None:
                parent_links[slot] = ~len(leaf_fractions)
                leaf_fractions.append(len(indices) / len(points))
                continue
            normal, offset, right_mask = split
            parent_links[slot] = len(children)
            normals.append(normal)
            offsets.append(offset)
            children.append([0, 0])
            stack += [
                (indices[right_mask], children[-1], 1),
                (indices[~right_mask], children[-1], 0),
            ]
        planes = np.array(normals, np.float32).reshape(-1, points.shape[1])
        return cls(
            roots,
            planes,
            np.array(offsets),
            np.array(children, np.int64).reshape(-1, 2),
            np.array(leaf_fractions),
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf index of each vector in each tree."""
        nodes = np.tile(np.array(self.roots)[:, None], len(vectors))
        for tree_nodes in nodes:
            while len(rows := np.flatnonzero(tree_nodes >= 0)):
                node_ids = tree_nodes[rows]
                right_mask = (self.normals[node_ids] * vectors[rows]).sum(
                    axis=1
                ) > self.offsets[node_ids]
                tree_nodes[rows] = self.children[node_ids, right_mask.astype(int)]
        return ~nodes.T

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, ordered by the query's summed squared distance to the hyperplanes separating it from each.

        All trees share one priority queue of unexplored branches, so the most promising branch is expanded first.
        """
        queue = sorted((0.0, root) for root in self.roots)
        while queue:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(self.normals[node] @ query - self.offsets[node])
                left, right = self.children[node].tolist()
                node, far_child = (right, left) if margin > 0 else (left, right)
                heapq.heappush(queue, (cost + margin * margin, far_child))
            yield ~node


def _random_split(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Return a unit normal, the split offset nearest the median and the right-side mask, or None if there is no split."""
    anchor = points[rng.integers(len(points))]
    candidates = np.flatnonzero((points != anchor).any(axis=1))
    if not len(candidates):
        return None
    direction = points[rng.choice(candidates)] - anchor
    direction /= np.abs(direction).max()
    normal = (direction / np.linalg.norm(direction)).astype(np.float32)
    projections = (normal * points).sum(axis=1)
    ordered = np.sort(projections)
    split_indices = np.flatnonzero(ordered[1:] > ordered[:-1])
    if not len(split_indices):
        return None
    split_idx = split_indices[np.argmin(np.abs(split_indices + 1 - len(points) / 2))]
    return (
        normal,
        (ordered[split_idx] + ordered[split_idx + 1]) / 2,
        projections > ordered[split_idx],
    )
