from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from prepspark.llm import queries
from prepspark.llm.forest import RandomProjectionForest
from prepspark.llm.nearest import build_index, nearest_neighbours
from prepspark.sources.tables import create_small_table
from tests.llm.corpus import read_rows, with_conflicting_columns


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, "vec_id LONG, embedding ARRAY<DOUBLE>")
    )


def compute_recall(rows, vectors: dict[int, list[float]]) -> float:
    """Check ranks, ordering and distances, then return recall@10 against the exact nearest neighbours."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, distance in sorted(map(tuple, rows)):
        neighbours_by_query[query_id].append((distance, vec_id))
        assert rank == len(neighbours_by_query[query_id])
        assert distance == pytest.approx(
            np.linalg.norm(np.subtract(vectors[query_id], vectors[vec_id])), abs=1e-12
        )
    assert set(neighbours_by_query) == {
        vec_id for vec_id in vectors if vec_id % 100 == 0
    }
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == 10
        ranked_ids = ids[
            np.lexsort((ids, np.linalg.norm(matrix - vectors[query_id], axis=1)))
        ]
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(ranked_ids[ranked_ids != query_id][:10])
        )
    return hits / (10 * len(neighbours_by_query))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
def test_query_meets_recall_target_and_skips_invalid_vectors(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(data_dir, "embeddings")
        if row["vec_id"] < 1000
    }
    assert (
        compute_recall(queries.embedding_neighbours(spark, data_dir).collect(), vectors)
        >= 0.9
    )


def test_clustered_vectors_with_many_duplicates_probe_few_leaves(spark):
    rng = np.random.default_rng(0)
    points = 10 * rng.normal(size=(40, 12))[rng.integers(40, size=6000)] + rng.normal(
        size=(6000, 12)
    )
    points[::3] = points[0]
    vectors_df = create_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, sample_rows=1500, cell_rows=300)
    assert np.diff(index.cell_tasks).max() > 1
    assert index.leaves_per_query < len(index.forest.shares) / 10
    rows = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), index
    ).collect()
    assert compute_recall(rows, dict(enumerate(points.tolist()))) >= 0.95
    assert sorted(row.vec_id for row in rows if row.query_id == 300) == list(
        range(0, 30, 3)
    )


def test_handles_few_candidates_ties_and_duplicate_rows(spark):
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (7, [1.0, 2.0]),
        (7, [1.0, 2.0]),
        (3, [2.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = create_vectors_df(spark, rows)
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), build_index(vectors_df)
    )
    assert sorted(map(tuple, actual.collect())) == [(0, 1, 3, 1.0), (0, 2, 7, 1.0)]


def test_empty_table_returns_no_neighbours(spark, empty_corpus_dir):
    assert queries.embedding_neighbours(spark, empty_corpus_dir).collect() == []


def test_traversal_starts_at_query_leaves_and_visits_every_leaf_once():
    points = np.random.default_rng(1).normal(size=(300, 5))
    forest = RandomProjectionForest.grow(points, trees=3, leaf_points=10, seed=0)
    visited = list(forest.nearest_leaves(points[0]))
    assert sorted(visited[:3]) == forest.leaves_of(points[:1])[0].tolist()
    assert sorted(visited) == list(range(len(forest.shares)))
