"""Approximate nearest neighbour search by Euclidean distance, using a random-projection forest.

The trees are built on a bounded sample, and every vector is assigned to one leaf per tree. A query traverses all
trees with a single priority queue to select the leaves to search. Adjacent leaves are grouped into *cells*. A cell's
vectors and queries are shuffled to the same task, which reranks the candidates by exact distance. A cell skewed by
many identical vectors is split by id, and its queries are replicated to every split.

The number of leaves to search depends on the data, so it is tuned empirically: an exact search on some sampled vectors
provides the ground truth, and the leaf budget is set to reach the target recall. Clustered data needs only a few leaves.
No index helps much with unstructured high-dimensional vectors, so the budget grows accordingly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    desc,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.types import FloatType

from prepspark.functions.sql import column
from prepspark.llm.arrays import (
    lengths_to_offsets,
    first_occurrences,
    list_array,
    hash_rows,
    ranges,
    matrix_to_list_array,
    sorted_unique,
)
from prepspark.llm.forest import RandomProjectionForest
from prepspark.operators.kernels import group_batches_by_key, to_matrix
from prepspark.sources.tables import create_empty_table

_RESULT_SCHEMA = "query_id LONG, rank INT, vec_id LONG, distance DOUBLE"
_MIN_SAMPLE_POINTS_PER_LEAF = 8
_MIN_LEAVES_PER_TREE = 4
_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class VectorIndex:
    """A forest with its leaf-to-cell mapping, per-cell task ranges, and leaf budget for a top-`k` search."""

    forest: RandomProjectionForest
    cell_of_leaf: np.ndarray
    cell_tasks: np.ndarray
    k: int
    leaves_per_query: int

    def file_vectors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            id_hashes = hash_rows(batch["id"].to_numpy())
            for leaves in self.forest.leaves_of(_to_float64_matrix(batch["vector"])).T:
                cells = self.cell_of_leaf[leaves]
                tasks = (
                    self.cell_tasks[cells] + id_hashes % np.diff(self.cell_tasks)[cells]
                )
                yield _with_routing_columns(
                    batch, tasks, matrix_to_list_array(leaves[:, None])
                )

    def send_queries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            b.slice(start, _QUERY_BATCH_SIZE)
            for b in batches
            for start in range(0, len(b), _QUERY_BATCH_SIZE)
        ):
            routes = []
            for row, query in enumerate(_to_float64_matrix(batch["vector"])):
                leaves = np.sort(
                    list(
                        islice(self.forest.nearest_leaves(query), self.leaves_per_query)
                    )
                )
                cells, cell_starts = np.unique(
                    self.cell_of_leaf[leaves], return_index=True
                )
                for cell, cell_leaves in zip(cells, np.split(leaves, cell_starts[1:])):
                    routes += [
                        (row, task, cell_leaves)
                        for task in range(*self.cell_tasks[cell : cell + 2])
                    ]
            rows, tasks, search_leaves = zip(*routes)
            leaf_lists = list_array(
                np.concatenate(search_leaves),
                lengths_to_offsets(list(map(len, search_leaves))),
            )
            yield _with_routing_columns(
                batch.take(list(rows)), np.array(tasks), leaf_lists
            )


def build_index(
    vectors: DataFrame,
    *,
    k: int = 10,
    recall: float = 0.98,
    trees: int = 8,
    sample_rows: int = 32_768,
    probes: int = 128,
    leaf_rows: int = 64,
    cell_rows: int = 8_192,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex | None:
    """Build the forest on up to `sample_rows` vectors, and use `probes` of them to tune for `recall` at `k`.

    Leaves hold up to `leaf_rows` vectors, as far as the sample resolution allows. Return None if no vector is valid.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    most_common_size = (
        valid_vectors.groupBy(size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    if most_common_size is None:
        return None
    dimensions, num_rows = most_common_size
    corpus = valid_vectors.filter(size("vector") == dimensions)
    sample_key = pmod(xxhash64("id", lit(seed)), lit(2**32)) / 2**32
    prefiltered = corpus.filter(sample_key < (2 * sample_rows + 64) / num_rows)
    sample = (
        (corpus if prefiltered.isEmpty() else prefiltered)
        .orderBy(sample_key, "id", "vector")
        .limit(sample_rows)
        .toArrow()
    )

    samples_per_leaf = max(
        leaf_rows * len(sample) / num_rows, _MIN_SAMPLE_POINTS_PER_LEAF
    )
    forest = RandomProjectionForest.grow(
        _to_float64_matrix(sample["vector"]), trees, samples_per_leaf, seed
    )
    leaf_sizes = forest.shares * num_rows
    _, cell_of_leaf = np.unique(
        (np.cumsum(leaf_sizes) - leaf_sizes / 2) // cell_rows, return_inverse=True
    )
    cell_tasks = lengths_to_offsets(
        np.bincount(cell_of_leaf, leaf_sizes) // (2 * cell_rows) + 1
    )
    leaves_needed = _count_leaves_needed(forest, corpus, sample.slice(0, probes), k)
    leaf_budget = max(
        int(np.quantile(leaves_needed or [0], recall, method="higher")),
        _MIN_LEAVES_PER_TREE * trees,
    )
    return VectorIndex(forest, cell_of_leaf, cell_tasks, k, leaf_budget)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    index: VectorIndex | None,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate nearest neighbours of each `query_id`: `vec_id`, 1-based `rank` and exact `distance`.

    A query never matches its own id. Ties are broken by the smaller id, and duplicate rows count once. Rows in
    either input are skipped if the id is null, or if the vector is null, all zeros, not of the indexed dimension, or
    contains a null or non-finite value. Other columns are ignored. If either input is empty, no rows are returned.
    """
    if index is None:
        return create_empty_table(vectors.sparkSession, _RESULT_SCHEMA)

    def route_to_tasks(df: DataFrame, is_query: bool) -> DataFrame:
        valid_df = _filter_valid_vectors(df, id_col, vector_col).filter(
            size("vector") == index.forest.normals.shape[1]
        )
        schema = f"id LONG, vector {valid_df.schema['vector'].dataType.simpleString()}, task LONG, leaves ARRAY<LONG>"
        routed = valid_df.mapInArrow(
            index.send_queries if is_query else index.file_vectors, schema
        )
        return routed.withColumn("is_query", lit(is_query))

    combined = route_to_tasks(vectors, False).unionByName(route_to_tasks(queries, True))
    partitioned = combined.repartition("task").sortWithinPartitions("task", "is_query")
    candidates = partitioned.mapInArrow(
        partial(_rerank, index.k), "query_id LONG, vec_id LONG, distance DOUBLE"
    )
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    top_k = candidates.withColumn("rank", rank).filter(col("rank") <= index.k)
    return top_k.select("query_id", "rank", "vec_id", "distance").distinct()


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    element_type = getattr(df.schema[vector_col].dataType, "elementType", None)
    vector = column(vector_col).cast(
        "ARRAY<FLOAT>" if element_type == FloatType() else "ARRAY<DOUBLE>"
    )
    vectors = df.select(column(id_col).cast("long").alias("id"), vector.alias("vector"))
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _to_float64_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_matrix(vectors).astype(np.float64)


def _with_routing_columns(
    batch: pa.RecordBatch, tasks: np.ndarray, leaves: pa.Array
) -> pa.RecordBatch:
    return batch.append_column("task", pa.array(tasks)).append_column("leaves", leaves)


def _top_k_indices(distances: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    candidates = (
        np.flatnonzero(distances <= np.partition(distances, k)[k])
        if len(ids) > k
        else np.arange(len(ids))
    )
    return candidates[np.lexsort((ids[candidates], distances[candidates]))[:k]]


def _rerank(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer each cell's vectors, which arrive first, then yield each query's `k` nearest in its selected leaves."""
    for task_batches in group_batches_by_key(batches, "task"):
        vector_batches = []
        for batch in task_batches:
            num_vectors = batch["is_query"].false_count
            if num_vectors:
                vector_batches.append(batch.slice(0, num_vectors))
            if vector_batches and num_vectors < len(batch):
                yield _rank_candidates(
                    pa.concat_batches(vector_batches), batch.slice(num_vectors), k
                )


def _rank_candidates(
    cell: pa.RecordBatch, queries: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    ids, leaves, vectors = (
        cell["id"].to_numpy(),
        cell["leaves"].flatten().to_numpy(),
        _to_float64_matrix(cell["vector"]),
    )
    # Deduplicate vectors, which repeat if the input has duplicate rows or the cell has leaves from several trees.
    unique_indices, inverse = first_occurrences(
        hash_rows(ids, *vectors.view(np.int64).T)
    )
    leaf_order = np.argsort(leaves)
    ids, vectors, leaves, inverse = (
        ids[unique_indices],
        vectors[unique_indices],
        leaves[leaf_order],
        inverse[leaf_order],
    )
    results = []
    for query_id, query, search_leaves in zip(
        queries["id"].to_numpy(),
        _to_float64_matrix(queries["vector"]),
        queries["leaves"],
    ):
        starts, ends = (
            np.searchsorted(leaves, search_leaves.values.to_numpy(), side)
            for side in ("left", "right")
        )
        rows = sorted_unique(inverse[ranges(starts, ends - starts)])
        rows = rows[ids[rows] != query_id]
        distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
        top_k = _top_k_indices(distances, ids[rows], k)
        results.append(
            (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "distance"]
    )


def _count_leaves_needed(
    forest: RandomProjectionForest, corpus: DataFrame, probes: pa.Table, k: int
) -> list[int]:
    """Count the leaves visited to reach each true neighbour of each probe. Scans the corpus once."""
    probe_ids = probes["id"].to_numpy()
    probe_vectors = _to_float64_matrix(probes["vector"])

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centroid = probe_vectors.mean(axis=0)
        for batch in filter(len, batches):
            ids, vectors = batch["id"].to_numpy(), _to_float64_matrix(batch["vector"])
            # Squared distances, minus a per-probe constant that doesn't affect the ranking.
            distances = (
                np.square(vectors - centroid).sum(axis=1)
                - 2 * (probe_vectors - centroid) @ (vectors - centroid).T
            )
            top_k = np.array(
                [_top_k_indices(row, ids, k + 1) for row in np.nan_to_num(distances)]
            )
            probe_indices, positions = np.nonzero(ids[top_k] != probe_ids[:, None])
            rows = top_k[probe_indices, positions]
            columns = [
                probe_indices,
                ids[rows],
                distances[probe_indices, rows],
                matrix_to_list_array(forest.leaves_of(vectors[rows])),
            ]
            yield pa.record_batch(columns, ["probe", "id", "distance", "leaves"])

    candidates = corpus.mapInArrow(
        brute_force_search, "probe LONG, id LONG, distance DOUBLE, leaves ARRAY<LONG>"
    )
    rank = row_number().over(Window.partitionBy("probe").orderBy("distance", "id"))
    ground_truth = (
        candidates.withColumn("rank", rank)
        .filter(col("rank") <= k)
        .groupBy("probe")
        .agg(collect_list("leaves"))
    )
    leaves_needed = []
    for probe, neighbours in ground_truth.collect():
        target_leaves = {leaf for leaves in neighbours for leaf in leaves}
        for num_visited, leaf in enumerate(
            forest.nearest_leaves(probe_vectors[probe]), 1
        ):
            if leaf in target_leaves:
                leaves_needed += [
                    num_visited for leaves in neighbours if leaf in leaves
                ]
                neighbours = [leaves for leaves in neighbours if leaf not in leaves]
                if not neighbours:
                    break
    return leaves_needed
