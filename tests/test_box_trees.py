"""Tests that pruning with distance bounds never changes nearest-neighbour search results."""

from __future__ import annotations

import numpy as np
import pytest

from prepspark.operators.box_trees import Block, BoxTree


def generate_anisotropic_points(size: int) -> np.ndarray:
    """Generate points with a few high-variance features and many low-variance ones, one of which has outliers."""
    rng = np.random.default_rng(7)
    points = rng.normal(size=(size, 24)) * np.r_[20, 15, 10, np.ones(21)]
    points[::97, -1] += 500
    return points.round(1)


def test_per_leaf_bounds_apply_only_to_split_axes():
    points = generate_anisotropic_points(1_000)
    initial_tree = BoxTree.grow(points, 64)
    leaves = initial_tree.leaves_of(points)
    tree = initial_tree.tightened(points, leaves)
    query_points = np.r_[points[:50], 3 * points[:50]]

    lower_bounds = tree.least_distances(query_points)

    distances = np.linalg.norm(query_points[:, None] - points, axis=2)
    for leaf in np.unique(leaves):
        assert (lower_bounds[:, leaf] <= distances[:, leaves == leaf].min(axis=1)).all()
    assert ((lower_bounds[:50] > 0).sum(axis=1) == len(tree.lows) - 1).all()
    is_split = np.isin(np.arange(24), tree.splits[:, 0])
    lows = np.where(is_split, tree.lows, tree.lows[::-1])
    highs = np.where(is_split, tree.highs, tree.highs[::-1])
    assert (
        tree._replace(lows=lows, highs=highs).least_distances(query_points)
        == lower_bounds
    ).all()


@pytest.mark.parametrize("size", [1, 4, 300, 9_000])
def test_neighbour_search_is_exact_with_and_without_radius(size):
    points = generate_anisotropic_points(size)
    ids = np.arange(size)
    points[1::50] = points[0]
    query_ids = ids[:200]
    radii = np.where(query_ids % 2, 7.0, np.inf)

    distances, neighbour_ids = Block(ids, points).nearest(
        query_ids, points[query_ids], radii, 5
    )

    for query_id in query_ids:
        exact_distances = np.sqrt(
            np.cumsum(np.square(points - points[query_id]), axis=1)[:, -1]
        )
        ranked_ids = np.argsort(exact_distances, kind="stable")
        expected = ranked_ids[
            (ranked_ids != query_id) & (exact_distances[ranked_ids] <= radii[query_id])
        ][:5]
        assert (
            neighbour_ids[query_id, np.isfinite(distances[query_id])].tolist()
            == expected.tolist()
        )
        assert (
            distances[query_id, : len(expected)].tolist()
            == exact_distances[expected].tolist()
        )
