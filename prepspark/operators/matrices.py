"""Covariance and correlation matrices from mergeable co-moments.

Co-moments are computed per batch after centring on the batch means, then merged with Chan's formulas, first within
each task and then by tree aggregation. This avoids catastrophic cancellation regardless of row order. Input rows
are never shuffled, and the size of the collected result depends only on the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepspark.functions.sql import array, quoted, vector
from prepspark.operators.kernels import CoMoments, to_matrix
from prepspark.operators.statistics import aggregate_features
from prepspark.session import parallelism

_FAN_IN = 256
# A variance below this fraction of the sum of squares has lost too much precision to be used.
_MIN_VARIANCE_RATIO = 1e-4


@dataclass(frozen=True)
class Covariance:
    """Sample covariance of complete vectors. `matrix` is None with fewer than two rows, and `means` with no rows."""

    row_count: int
    means: np.ndarray | None
    matrix: np.ndarray | None


@dataclass(frozen=True)
class Correlation:
    """Pearson's r over pairwise-complete rows. `correlation` is None if either column is constant on those rows."""

    column_a: str
    column_b: str
    pair_count: int
    correlation: float | None


def sum_over_rows(
    df: DataFrame,
    vector_sql: str,
    shape: tuple[int, ...],
    batch_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply `batch_fn` to each batch of vectors produced by `vector_sql` and sum the results."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += batch_fn(to_matrix(batch.column(0)))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": total.ravel()[nonzero_indices]}
        )

    partials_df = df.selectExpr(f"{vector_sql} AS vector").mapInArrow(
        sum_partition, "cell BIGINT, total DOUBLE"
    )
    totals = partials_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    result = np.zeros(shape)
    result.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return result


def co_moments(
    df: DataFrame, vector_sql: str, num_features: int, complete_only: bool
) -> CoMoments:
    """Compute the co-moments of `vector_sql` in one scan. With `complete_only`, skip vectors with missing values."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (to_matrix(batch.column(0)) for batch in batches if batch.num_rows)
        filtered_blocks = (
            rows[np.isfinite(rows).all(axis=1)] if complete_only else rows
            for rows in blocks
        )
        yield CoMoments.merged(
            map(CoMoments.of, filtered_blocks), num_features
        ).to_batch()

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield CoMoments.merged(
            CoMoments.from_batches(batches, num_features), num_features
        ).to_batch()

    partials_df = df.selectExpr(f"{vector_sql} AS vector").mapInArrow(
        aggregate_partition, "part ARRAY<DOUBLE>"
    )
    num_partitions = max(parallelism(df.sparkSession), 2)
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        partials_df = partials_df.repartition(num_partitions).mapInArrow(
            merge_partials, partials_df.schema
        )
    return CoMoments.merged(
        CoMoments.from_batches(partials_df.toArrow().to_batches(), num_features),
        num_features,
    )


def covariance(df: DataFrame, vector_sql: str, num_features: int) -> Covariance:
    """Compute the means and covariance matrix of equal-length vectors in one scan, skipping any with missing values."""
    moments = co_moments(df, vector_sql, num_features, complete_only=True)
    count = int(moments.counts.max(initial=0))
    means = moments.means.diagonal() if count else None
    return Covariance(
        count, means, moments.crossed / (count - 1) if count > 1 else None
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> list[Correlation]:
    """Compute the correlation of each column pair, in table order, using pairwise deletion of missing values."""
    num_features = len(columns)
    if num_features < 2:
        return []
    counts, _, scatter, cross_products, squares = co_moments(
        df, vector(columns), num_features, complete_only=False
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        matrix = cross_products / np.sqrt(scatter) / np.sqrt(scatter.T)
    is_unstable = (counts > 1) & (scatter < _MIN_VARIANCE_RATIO * squares)
    pairs = list(combinations(range(num_features), 2))
    unstable_pairs = [
        (a, b) for a, b in pairs if is_unstable[a, b] or is_unstable[b, a]
    ]
    for (a, b), value in zip(
        unstable_pairs,
        _stable_correlations(df, [(columns[a], columns[b]) for a, b in unstable_pairs]),
    ):
        matrix[a, b] = value
    coefficients = np.where(
        (counts > 1) & np.isfinite(matrix), matrix.clip(-1, 1), None
    )
    return [
        Correlation(columns[a], columns[b], int(counts[a, b]), coefficients[a, b])
        for a, b in pairs
    ]


def _stable_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> list[float | None]:
    """Compute correlations with Spark's online co-moment aggregates.

    This is slower than matrix products, but numerically stable for near-constant columns.
    """
    if not pairs:
        return []
    struct_exprs = (
        f"struct({index} AS feature, double({quoted(a)}) AS x, double({quoted(b)}) AS y)"
        for index, (a, b) in enumerate(pairs)
    )
    correlation_sql = (
        "try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x)))"
    )
    results = aggregate_features(
        df.selectExpr(f"inline({array(struct_exprs)})"), {"r": correlation_sql}
    )
    return [results[index]["r"] for index in range(len(pairs))]
