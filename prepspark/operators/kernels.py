"""NumPy helpers that run inside tasks, on one Arrow batch or one bounded block of rows."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# When normalizing signs, loadings within this tolerance of the largest magnitude are treated as tied.
_SIGN_TIE_TOLERANCE = 1e-9


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists of doubles to a matrix with one row per list. Null elements become NaN."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths. NaN becomes null."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values, from_pandas=True))


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Return one batch iterator per key value. The input must be sorted by the integer column `key`."""

    def slice_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            values = batch[key].to_numpy()
            for start, end in pairwise(
                [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
            ):
                yield values[start], batch.slice(start, end - start)

    return (
        map(itemgetter(1), group) for _, group in groupby(slice_by_key(), itemgetter(0))
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in batches of `batch_size`. The last batch may be smaller."""
    buffer: list[pa.RecordBatch] = []
    rows_needed = batch_size
    for batch in batches:
        while len(batch) >= rows_needed:
            yield pa.concat_batches([*buffer, batch.slice(0, rows_needed)])
            batch = batch.slice(rows_needed)
            buffer = []
            rows_needed = batch_size
        if len(batch):
            buffer.append(batch)
            rows_needed -= len(batch)
    if buffer:
        yield pa.concat_batches(buffer)


class CoMoments(NamedTuple):
    """Pairwise-complete co-moments. Entry [a, b] of each matrix covers the rows where both columns are finite.

    The matrices hold the row count, the mean of a, the sum of squared deviations of a, the sum of cross products
    of deviations, and the sum of squares that `scatter` was computed from, which is used to detect precision loss.
    """

    counts: np.ndarray
    means: np.ndarray
    scatter: np.ndarray
    crossed: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> CoMoments:
        is_finite = np.isfinite(rows)
        weights = is_finite.astype(float)
        values = np.where(is_finite, rows, 0)
        # Clip the mean to the value range so that a constant column is centred exactly.
        mins = values.min(0, where=is_finite, initial=np.inf)
        maxs = values.max(0, where=is_finite, initial=-np.inf)
        centre = np.where(
            is_finite.any(0),
            (values.sum(0) / weights.sum(0).clip(min=1)).clip(mins, maxs),
            0,
        )
        centred = np.where(is_finite, values - centre, 0)
        pair_weights = weights[:, :1] if is_finite.all() else weights
        counts, sums, squares = (
            np.broadcast_to(terms.T @ pair_weights, (len(centre), len(centre)))
            for terms in (weights, centred, centred**2)
        )
        offsets = sums / counts.clip(min=1)
        cross_products = centred.T @ centred - sums * offsets.T
        return cls(
            counts,
            centre[:, None] + offsets,
            squares - sums * offsets,
            cross_products,
            squares,
        )

    @classmethod
    def merged(cls, partials: Iterable[CoMoments], num_features: int) -> CoMoments:
        total = cls(*np.zeros((len(cls._fields), num_features, num_features)))
        for partial in partials:
            delta = partial.means - total.means
            weight = partial.counts / (total.counts + partial.counts).clip(min=1)
            total = cls(
                total.counts + partial.counts,
                total.means + delta * weight,
                total.scatter + partial.scatter + total.counts * weight * delta * delta,
                total.crossed
                + partial.crossed
                + total.counts * weight * delta * delta.T,
                total.squares + partial.squares,
            )
        return total

    @classmethod
    def from_batches(
        cls, batches: Iterable[pa.RecordBatch], num_features: int
    ) -> Iterator[CoMoments]:
        rows = (
            row for batch in filter(len, batches) for row in to_matrix(batch.column(0))
        )
        return (cls(*row.reshape(-1, num_features, num_features)) for row in rows)

    def to_batch(self) -> pa.RecordBatch:
        return pa.record_batch({"part": [np.ravel(self)]})


def descending_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh((matrix + matrix.T) / 2)
    return eigenvalues[::-1].clip(min=0), eigenvectors[:, ::-1]


def principal_axes(
    matrix: np.ndarray, num_components: float
) -> tuple[list[float], list[list[float]]]:
    """Return the variances and loadings of the top `num_components` components of a covariance matrix.

    If `num_components` is below 1, select the fewest components whose cumulative explained variance ratio exceeds it.
    """
    variances, eigenvectors = descending_eigenpairs(matrix)
    total_variance = np.trace(matrix)
    if num_components >= 1:
        count = int(num_components)
    else:
        count = (
            int(
                np.searchsorted(
                    np.cumsum(variances) / total_variance, num_components, side="right"
                )
            )
            + 1
            if total_variance
            else 0
        )
    return variances[:count].tolist(), signed(eigenvectors.T[:count])


def signed(components: np.ndarray) -> list[list[float]]:
    """Flip signs so that each component's largest-magnitude loading is positive. Near ties use the first loading."""
    normalized = []
    for component in components:
        magnitudes = np.abs(component)
        max_index = np.argmax(magnitudes >= magnitudes.max() - _SIGN_TIE_TOLERANCE)
        normalized.append((component * np.sign(component[max_index])).tolist())
    return normalized
