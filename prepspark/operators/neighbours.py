"""Exact k-nearest-neighbour search within groups, using spatial partitioning instead of a self-join.

Each group starts as one cell. At each level, a task builds a bounding-box tree on a sample of each oversized cell,
and the cell's rows are assigned to its leaves. A query first searches its own cell to get a search radius, then
traverses the trees to find other cells whose boxes lie within that radius. The trees affect only performance,
never the result. They are stored as DataFrames, so the number of groups is unbounded. Tree size is independent of
cell size, so a level with few trees is broadcast. Otherwise the rows are shuffled to their trees.

Searching another cell shuffles a copy of the query row. Cells are therefore as large as a task can comfortably
hold, and finer partitioning happens inside the task, where it needs no shuffle.

With many independent features the boxes prune little, and the cost per row grows with the group size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    expr,
    get,
    lit,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.types import DataType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from prepspark.functions.draws import random_fraction
from prepspark.operators.box_trees import Block, BoxTree
from prepspark.operators.kernels import (
    group_batches_by_key,
    rebatch,
    to_lists,
    to_matrix,
)
from prepspark.operators.skew import SALT, KeySalting
from prepspark.session import run_concurrently, parallelism
from prepspark.settings import (
    BROADCAST_BYTES,
    NEIGHBOUR_CELL_BYTES,
    NEIGHBOUR_CELL_ROWS,
)
from prepspark.sources.scratch import materialize

NUM_NEIGHBOURS = 5

# Approximate maximum number of leaves per cell at each level, and the number of rows sampled per leaf.
_FAN_OUT = 256
_SAMPLES_PER_LEAF = 32
_BATCH_ROWS = 4096
# Broadcast at most this many trees. With more, each tree would process only a few rows per batch.
_MAX_BROADCAST_TREES = 32
# Maximum number of tasks that share the queries originating in a full cell.
_LANES_PER_CELL = 4
# Adding zero normalizes -0.0 to 0.0, so equal vectors have the same hash.
_VECTOR_HASH = "xxhash64(transform(vector, x -> x + 0D))"
_NEIGHBOURS_SCHEMA = "ARRAY<STRUCT<distance: DOUBLE, neighbour_id: BIGINT>>"
_LEAVES_SCHEMA = "ARRAY<BIGINT>"

# Takes a cell's reference rows (its candidates or its tree) and returns a handler for batches of queries.
HandlerFactory = Callable[[pa.RecordBatch], Callable[[pa.RecordBatch], pa.Array]]
# Adds an `answer` column, computed by a handler built from the tree of each row's cell.
Router = Callable[[DataFrame, HandlerFactory], DataFrame]


def nearest_neighbours(points: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Find the `k` nearest other points in the group of each `wanted` point, by Euclidean distance, then lowest id.

    `points` has a group `label`, an `id` that is unique in the group, and a `vector` of doubles with no missing
    values and a fixed length per group. Returns `id`, `label`, `place` (1-based rank), `neighbour_id` and `distance`.

    Materialize `points` first: filtering a vector of derived columns makes Catalyst infer exponentially many constraints.
    """
    points = points.withColumn("cell", xxhash64("label"))
    # Among duplicate vectors, only the k + 1 lowest ids can be neighbours. Leading with the hash speeds up the sort.
    duplicate_rank = row_number().over(
        Window.partitionBy(expr(_VECTOR_HASH), "cell", "vector").orderBy("id")
    )
    pruned_df = (
        points.withColumn("copy_no", duplicate_rank)
        .where(f"copy_no <= {k + 1}")
        .select("cell", "id", "vector")
    )
    candidates, queries = materialize(pruned_df, "candidates"), points.where(
        "wanted"
    ).drop("wanted")
    cell_rows = _target_cell_rows(candidates)

    routers: list[Router] = []
    while (trees := _build_trees(candidates, cell_rows)) is not None:
        routers.append(_make_router(trees, cell_rows))
        routing_jobs = (
            partial(_route_to_leaves, rows, routers[-1])
            for rows in (candidates, queries)
        )
        candidates, queries = run_concurrently(points.sparkSession, *routing_jobs)
    size_kwargs = {
        "lane_rows": max(cell_rows // _LANES_PER_CELL, 1),
        "rows_at_once": max(cell_rows // 2, _BATCH_ROWS),
    }
    search = partial(
        _query_cells,
        residents=candidates,
        host=_make_search_factory(k),
        answer=_NEIGHBOURS_SCHEMA,
        **size_kwargs,
    )
    own_cell_results = search(queries.withColumn("radius", lit(np.inf)))
    if not routers:
        return _rank_neighbours([own_cell_results], k)

    own_cell_results = materialize(own_cell_results, "home-neighbours")
    radius = coalesce(get("answer.distance", k - 1), lit(np.inf))
    radius_queries = own_cell_results.withColumns(
        {"radius": radius, "home": col("cell"), "cell": xxhash64("label")}
    ).drop("answer")
    for router in routers:
        radius_queries = _route_to_leaves(radius_queries.where("cell <> home"), router)
    return _rank_neighbours(
        [own_cell_results, search(radius_queries.where("cell <> home"))], k
    )


def _target_cell_rows(candidates: DataFrame) -> int:
    """Return the target row count per cell, reduced for long vectors to fit the byte limit."""
    spark = candidates.sparkSession
    num_features = candidates.agg(F.max(size("vector"))).first()[0] or 1
    return max(
        min(
            NEIGHBOUR_CELL_ROWS.of(spark),
            NEIGHBOUR_CELL_BYTES.of(spark) // (8 * num_features),
        ),
        1,
    )


def _build_trees(candidates: DataFrame, cell_rows: int) -> DataFrame | None:
    """Build and materialize a `tree` for each oversized cell that can be split. Return None if there are none."""

    def build_tree(sample: pa.Table) -> pa.Table:
        num_leaves = min(sample["count"][0].as_py() / cell_rows, _FAN_OUT)
        tree = BoxTree.grow(
            to_matrix(sample.sort_by("id")["vector"]), sample.num_rows / num_leaves
        )
        return pa.table({"cell": sample["cell"][:1], "tree": [tree.to_lists()]}).slice(
            0, min(len(tree.splits), 1)
        )

    oversized_cells = candidates.groupBy("cell").count().where(col("count") > cell_rows)
    salting = KeySalting.from_counts(oversized_cells, ["cell"], "count", cell_rows)
    if salting.lanes is None:
        return None
    random_value = random_fraction(0, "tree", "cell", "id")
    sample_size = _FAN_OUT * _SAMPLES_PER_LEAF
    prefiltered_df = salting.join(
        candidates.where(random_value * cell_rows < sample_size / 4),
        oversized_cells,
        ["cell"],
        salt="id",
    )
    sample_df = prefiltered_df.where(random_value * col("count") < sample_size)
    trees = materialize(
        sample_df.groupBy("cell").applyInArrow(
            build_tree, "cell BIGINT, tree ARRAY<ARRAY<DOUBLE>>"
        ),
        "trees",
    )
    return None if trees.isEmpty() else trees


def _make_router(trees: DataFrame, cell_rows: int) -> Router:
    num_trees, size_bytes = trees.selectExpr(
        "count(*)", "8 * sum(size(flatten(tree)))"
    ).first()
    if num_trees > _MAX_BROADCAST_TREES or size_bytes > BROADCAST_BYTES.of(
        trees.sparkSession
    ):
        return lambda rows, host: _query_cells(
            rows, trees, host, _LEAVES_SCHEMA, cell_rows
        )
    broadcast_trees = trees.toArrow()
    return lambda rows, host: _query_broadcast_cells(
        rows, broadcast_trees, host, _LEAVES_SCHEMA
    )


def _route_to_leaves(rows: DataFrame, router: Router) -> DataFrame:
    """Assign each row whose cell has a tree to its leaf, or to every leaf within its `radius` if that column exists."""
    has_radius = "radius" in rows.columns

    def make_handler(residents: pa.RecordBatch) -> Callable[[pa.RecordBatch], pa.Array]:
        tree = BoxTree.from_lists(residents["tree"][0].as_py())

        def find_leaves(queries: pa.RecordBatch) -> pa.Array:
            points = to_matrix(queries["vector"])
            if not has_radius:
                return to_lists(tree.leaves_of(points), np.ones(len(points), int))
            within_radius = (
                tree.least_distances(points) <= queries["radius"].to_numpy()[:, None]
            )
            return to_lists(np.nonzero(within_radius)[1], within_radius.sum(axis=1))

        return find_leaves

    routed_df = router(rows, make_handler).withColumn("leaf", explode_outer("answer"))
    reassigned_df = routed_df.withColumn(
        "cell", expr("IF(leaf IS NULL, cell, xxhash64(cell, leaf))")
    )
    return materialize(reassigned_df.select(rows.columns), "placed")


def _make_search_factory(k: int) -> HandlerFactory:
    def make_handler(residents: pa.RecordBatch) -> Callable[[pa.RecordBatch], pa.Array]:
        block = Block(residents["id"].to_numpy(), to_matrix(residents["vector"]))

        def find_nearest(queries: pa.RecordBatch) -> pa.Array:
            query_ids = queries["id"].to_numpy()
            radii = queries["radius"].to_numpy()
            distances, neighbour_ids = block.nearest(
                query_ids, to_matrix(queries["vector"]), radii, k
            )
            is_match = np.isfinite(distances)
            pairs = pa.StructArray.from_arrays(
                [distances[is_match], neighbour_ids[is_match]],
                ["distance", "neighbour_id"],
            )
            return to_lists(pairs, is_match.sum(axis=1))

        return find_nearest

    return make_handler


def _query_cells(
    queries: DataFrame,
    residents: DataFrame,
    host: HandlerFactory,
    answer: str,
    lane_rows: int,
    rows_at_once: int = _BATCH_ROWS,
) -> DataFrame:
    """Add each query's `answer`, computed from its cell's reference rows in `residents`, or null if there are none.

    A task buffers one cell's reference rows, builds a handler from them with `host`, and streams the queries
    through it. Cells with many queries are salted to spread them across tasks.
    """
    query_columns = queries.columns
    schema, answer_type = _resolve_result_types(queries, answer)

    def extract_queries(
        group: Iterator[pa.RecordBatch], reference_batches: list[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in group:
            num_reference_rows = batch["visiting"].false_count
            reference_batches += [batch.slice(0, num_reference_rows)] * bool(
                num_reference_rows
            )
            yield batch.slice(num_reference_rows).select(query_columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in group_batches_by_key(batches, "task"):
            reference_batches, handler = [], None
            for query_batch in rebatch(
                extract_queries(group, reference_batches), rows_at_once
            ):
                handler = handler or (
                    reference_batches and host(pa.concat_batches(reference_batches))
                )
                answers = (
                    handler(query_batch)
                    if reference_batches
                    else pa.nulls(len(query_batch), answer_type)
                )
                yield query_batch.append_column("answer", answers)

    salted_dfs = KeySalting.measure(queries, ["cell"], 2 * lane_rows).in_lanes(
        queries, residents, "id"
    )
    query_df, reference_df = (
        df.withColumn("visiting", lit(df is salted_dfs[0])) for df in salted_dfs
    )
    combined_df = query_df.unionByName(
        reference_df, allowMissingColumns=True
    ).withColumn("task", xxhash64("cell", SALT))
    sorted_df = combined_df.repartition(
        parallelism(queries.sparkSession), "task"
    ).sortWithinPartitions("task", "visiting")
    return sorted_df.mapInArrow(process_partition, schema)


def _query_broadcast_cells(
    queries: DataFrame, residents: pa.Table, host: HandlerFactory, answer: str
) -> DataFrame:
    """Like `_query_cells`, but without a shuffle, for a few cells with one reference row each."""
    schema, answer_type = _resolve_result_types(queries, answer)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        handlers = {
            row["cell"][0].as_py(): host(row)
            for row in rebatch(residents.to_batches(), 1)
        }
        for batch in rebatch(batches, _BATCH_ROWS):
            cells = batch["cell"].to_numpy()
            has_handler = np.isin(cells, list(handlers))
            for cell in np.unique(cells[has_handler]):
                query_batch = batch.filter(cells == cell)
                yield query_batch.append_column("answer", handlers[cell](query_batch))
            unmatched_batch = batch.filter(~has_handler)
            yield unmatched_batch.append_column(
                "answer", pa.nulls(len(unmatched_batch), answer_type)
            )

    return queries.mapInArrow(process_partition, schema)


def _resolve_result_types(
    queries: DataFrame, answer: str
) -> tuple[StructType, pa.DataType]:
    """Return the query schema with the `answer` column appended, and that column's Arrow type."""
    schema = StructType(
        [*queries.schema.toNullable(), StructField("answer", DataType.fromDDL(answer))]
    )
    return schema, to_arrow_type(schema["answer"].dataType)


def _rank_neighbours(results: Sequence[DataFrame], k: int) -> DataFrame:
    neighbours_df = reduce(
        DataFrame.union,
        (result.selectExpr("id", "label", "inline(answer)") for result in results),
    )
    rank = row_number().over(
        Window.partitionBy("label", "id").orderBy("distance", "neighbour_id")
    )
    ranked_df = neighbours_df.withColumn("place", rank).where(f"place <= {k}")
    return ranked_df.select("id", "label", "place", "neighbour_id", "distance")
