"""Task-local exact nearest-neighbour search: bounding-box trees and search within a size-limited block of rows."""

from __future__ import annotations

import sys
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Serialize this module with task closures so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative tolerance for floating-point error in rotations and matrix products.
_ROUNDING_TOLERANCE = 1e-11
_LEAF_ROWS = 128
# Larger blocks are first partitioned into inner blocks, using a sample of one in every `_SAMPLE_STEP` rows.
_BLOCK_ROWS = 4096
_SAMPLE_STEP = 8
_NO_ID = np.iinfo(np.int64).max

# Parallel arrays of query point index, distance and neighbour id.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class BoxTree(NamedTuple):
    """A k-d tree that partitions space into boxes using median splits along principal axes.

    Each row of `splits` holds an axis, a threshold, and the left (<= threshold) and right child indices. A negative
    index r refers to leaf `~r`, whose bounding box spans `lows[~r]` to `highs[~r]`.
    """

    centre: np.ndarray
    axes: np.ndarray
    splits: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaf_points: float) -> BoxTree:
        """Split on the highest-variance axis down to `leaf_points` per leaf. Outliers are clipped when choosing axes."""
        centre = np.median(points, axis=0)
        num_dims = points.shape[1]
        clipped = (points - centre).clip(
            *np.quantile(points - centre, [0.05, 0.95], axis=0)
        )
        clipped /= np.abs(clipped).max() or 1
        axes = np.linalg.eigh(clipped.T @ clipped)[1]
        projected = (points - centre) @ axes
        clipped = clipped @ axes
        splits, boxes = [], []
        stack = [
            (
                np.arange(len(points)),
                np.full(num_dims, -np.inf),
                np.full(num_dims, np.inf),
                [0],
                0,
            )
        ]
        while stack:
            rows, low, high, parent, child_slot = stack.pop()
            split = (
                _median_split(projected[rows], clipped[rows])
                if len(rows) > leaf_points
                else None
            )
            if split is None:
                parent[child_slot] = ~len(boxes)
                boxes.append((low, high))
                continue
            parent[child_slot] = len(splits)
            splits.append([*split, 0, 0])
            axis_mask = np.arange(num_dims) == split[0]
            right_mask = projected[rows, split[0]] > split[1]
            stack.append(
                (
                    rows[right_mask],
                    np.where(axis_mask, split[1], low),
                    high,
                    splits[-1],
                    3,
                )
            )
            stack.append(
                (
                    rows[~right_mask],
                    low,
                    np.where(axis_mask, split[1], high),
                    splits[-1],
                    2,
                )
            )
        return cls(
            centre,
            axes,
            np.array(splits, float).reshape(-1, 4),
            *map(np.array, zip(*boxes)),
        )

    @classmethod
    def from_lists(cls, lists: list[list[float]]) -> BoxTree:
        num_dims = len(lists[0])
        shapes = (
            num_dims,
            (num_dims, num_dims),
            (-1, 4),
            (-1, num_dims),
            (-1, num_dims),
        )
        return cls(*(np.reshape(values, shape) for values, shape in zip(lists, shapes)))

    def to_lists(self) -> list[np.ndarray]:
        return [values.ravel() for values in self]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        projected = (points - self.centre) @ self.axes
        nodes = np.full(len(points), 0 if len(self.splits) else -1)
        while len(rows := np.flatnonzero(nodes >= 0)):
            axis, threshold, left, right = self.splits[nodes[rows]].T
            nodes[rows] = np.where(
                projected[rows, axis.astype(int)] > threshold, right, left
            )
        return ~nodes

    def tightened(self, points: np.ndarray, leaves: np.ndarray) -> BoxTree:
        """Return a copy of the tree with each leaf's bounding box shrunk to fit its points."""
        projected = (points - self.centre) @ self.axes
        lows = np.full_like(self.lows, np.inf)
        highs = np.full_like(self.highs, -np.inf)
        np.minimum.at(lows, leaves, projected)
        np.maximum.at(highs, leaves, projected)
        return self._replace(lows=lows, highs=highs)

    def least_distances(self, points: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each point to each leaf's bounding box.

        Axes without a split barely distinguish the leaves, so all leaves share one bounding box on those axes.
        """
        projected = (points - self.centre) @ self.axes
        is_split = np.isin(np.arange(len(self.axes)), self.splits[:, 0])
        low = np.where(is_split, -np.inf, self.lows.min(axis=0))
        high = np.where(is_split, np.inf, self.highs.max(axis=0))
        sq_distances = np.tile(
            _squared_norms(projected.clip(low, high) - projected), (len(self.lows), 1)
        )
        for coords, lows, highs in zip(
            projected.T[is_split], self.lows.T[is_split], self.highs.T[is_split]
        ):
            sq_distances += (coords.clip(lows[:, None], highs[:, None]) - coords) ** 2
        return (
            np.sqrt(sq_distances) * (1 - _ROUNDING_TOLERANCE)
            - _ROUNDING_TOLERANCE * np.sqrt(_squared_norms(projected))
        ).T


class Block:
    """A search index that partitions candidate rows into small leaves, grouped into inner blocks for large inputs."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, inner: bool = False
    ) -> None:
        if inner or len(ids) <= _BLOCK_ROWS:
            tree, make_child, self._waves = (
                BoxTree.grow(vectors, _LEAF_ROWS),
                _Leaf,
                [1, 4],
            )
        else:
            tree = BoxTree.grow(vectors[::_SAMPLE_STEP], _BLOCK_ROWS / _SAMPLE_STEP)
            make_child, self._waves = partial(Block, inner=True), [1]
        leaves = tree.leaves_of(vectors)
        self._tree = tree.tightened(vectors, leaves)
        self._parts = {
            leaf: make_child(ids[leaves == leaf], vectors[leaves == leaf])
            for leaf in np.unique(leaves)
        }

    @property
    def compared(self) -> int:
        """The number of pairwise distance comparisons so far."""
        return sum(child.compared for child in self._parts.values())

    def nearest(
        self, query_ids: np.ndarray, points: np.ndarray, radii: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and ids of each point's `k` nearest neighbours within its radius, excluding itself.

        Missing neighbours have infinite distance, and ties go to the lower id. A point with an infinite radius
        searches the nearest children first, to get a radius for pruning the rest.
        """
        lower_bounds = self._tree.least_distances(points).T
        search_radii = np.array(radii, float)
        passes = np.full(lower_bounds.shape, len(self._waves), np.int8)
        unbounded = np.isinf(search_radii)
        passes[:, unbounded] = np.searchsorted(
            self._waves, lower_bounds.T[unbounded].argsort().argsort(), side="right"
        ).T
        distances = np.full((len(points), k), np.inf)
        ids = np.full((len(points), k), _NO_ID)
        for pass_idx in range(len(self._waves) + 1):
            for leaf, child in self._parts.items():
                rows = np.flatnonzero(
                    (passes[leaf] == pass_idx) & (lower_bounds[leaf] <= search_radii)
                )
                if len(rows):
                    query_idx, new_distances, new_ids = child.pairs_within(
                        query_ids[rows], points[rows], search_radii[rows], k
                    )
                    if len(query_idx):
                        _merge_nearest_in_place(
                            distances, ids, rows[query_idx], new_distances, new_ids
                        )
                        search_radii[rows] = np.minimum(
                            search_radii[rows], distances[rows, -1]
                        )
        return distances, ids

    def pairs_within(
        self, query_ids: np.ndarray, points: np.ndarray, radii: np.ndarray, k: int
    ) -> Pairs:
        distances, ids = self.nearest(query_ids, points, radii, k)
        is_valid = np.isfinite(distances)
        return np.nonzero(is_valid)[0], distances[is_valid], ids[is_valid]


class _Leaf:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids = ids
        self._vectors = vectors
        self._centre = np.median(vectors, axis=0)
        centred = vectors - self._centre
        self._factors = -2 * centred.T
        self._squares = (1 - _ROUNDING_TOLERANCE) * np.square(centred).sum(axis=1)
        self.compared = 0

    def pairs_within(
        self, query_ids: np.ndarray, points: np.ndarray, radii: np.ndarray, k: int
    ) -> Pairs:
        """Return pairs with other rows within each point's radius, or at least the `k` nearest if it is infinite.

        A matrix product prunes most pairs, and exact distances are computed for the rest.
        """
        vectors = self._vectors
        centred = points - self._centre
        num_candidates = k + 1
        self.compared += len(points) * len(vectors)
        partial_sq_distances = centred @ self._factors
        partial_sq_distances += self._squares
        unbounded = np.flatnonzero(np.isinf(radii))
        if len(unbounded) and len(vectors) > num_candidates:
            closest = np.argpartition(
                partial_sq_distances[unbounded], num_candidates, axis=1
            )[:, :num_candidates]
            radii[unbounded] = _euclidean_distances(
                points[unbounded, None], vectors[closest]
            ).max(axis=1)
        thresholds = radii**2 * (1 + _ROUNDING_TOLERANCE) - (
            1 - _ROUNDING_TOLERANCE
        ) * _squared_norms(centred)
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(partial_sq_distances <= thresholds[:, None]), len(vectors)
        )
        distances = _euclidean_distances(points[query_idx], vectors[candidate_idx])
        is_valid = (distances <= radii[query_idx]) & (
            query_ids[query_idx] != self._ids[candidate_idx]
        )
        return (
            query_idx[is_valid],
            distances[is_valid],
            self._ids[candidate_idx[is_valid]],
        )


def _median_split(
    projected: np.ndarray, clipped: np.ndarray
) -> tuple[int, float] | None:
    """Return the highest-variance non-constant axis and the split threshold nearest its median, if there is one."""
    varying_axes = np.flatnonzero(np.ptp(projected, axis=0) > 0)
    if not len(varying_axes):
        return None
    axis = varying_axes[np.argmax(clipped[:, varying_axes].var(axis=0))]
    sorted_coords = np.sort(projected[:, axis])
    candidates = np.flatnonzero(sorted_coords[1:] > sorted_coords[:-1])
    split_idx = candidates[np.argmin(np.abs(candidates + 1 - len(sorted_coords) / 2))]
    midpoint = sorted_coords[split_idx] / 2 + sorted_coords[split_idx + 1] / 2
    return axis, (
        midpoint
        if midpoint < sorted_coords[split_idx + 1]
        else sorted_coords[split_idx]
    )


def _merge_nearest_in_place(
    distances: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_distances: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    updated_rows = np.unique(rows)
    k = distances.shape[1]
    query_idx = np.concatenate([np.repeat(updated_rows, k), rows])
    all_distances = np.append(distances[updated_rows], new_distances)
    all_ids = np.append(ids[updated_rows], new_ids)
    order = np.lexsort((all_ids, all_distances, query_idx))
    top_k = order[
        np.searchsorted(query_idx[order], updated_rows)[:, None] + np.arange(k)
    ]
    distances[updated_rows], ids[updated_rows] = all_distances[top_k], all_ids[top_k]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # cumsum adds in feature order, so identical vector pairs get the same distance in every task.
    return np.sqrt(np.cumsum(np.square(left - right), axis=-1)[..., -1])
