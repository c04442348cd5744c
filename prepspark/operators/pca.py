"""Fit principal components, from the covariance matrix or iteratively, and project rows onto them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from prepspark.errors import ConvergenceError
from prepspark.functions.names import deduplicate_names
from prepspark.functions.sql import array, double, quoted, vector
from prepspark.operators.kernels import (
    descending_eigenpairs,
    principal_axes,
    signed,
    to_lists,
    to_matrix,
)
from prepspark.operators.long_form import melt_vectors
from prepspark.operators.matrices import covariance, sum_over_rows
from prepspark.operators.statistics import compute_feature_moments
from prepspark.operators.steps import FittedStage, Step

DEFAULT_VARIANCE_SHARE = 0.95

# Extra dimensions iterated beyond the requested components to speed up convergence.
_OVERSAMPLING_DIMENSIONS = 27
_COORDINATES = "_coordinates"


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit-length components in descending order of variance, each with its largest-magnitude loading positive."""

    row_count: int
    means: Sequence[float] = ()
    loadings: Sequence[Sequence[float]] = ()
    variances: Sequence[float] = ()
    total_variance: float = 0.0

    @property
    def explained_share(self) -> float | None:
        return (
            sum(self.variances) / self.total_variance if self.total_variance else None
        )

    def records(self) -> list[dict[str, Any]]:
        total_variance = self.total_variance or float("inf")
        return [
            {
                "component_no": index + 1,
                "variance": self.variances[index],
                "variance_ratio": self.variances[index] / total_variance,
                "cumulative_ratio": cumulative_variance / total_variance,
                "loadings": self.loadings[index],
            }
            for index, cumulative_variance in enumerate(accumulate(self.variances))
        ]


@dataclass(frozen=True)
class PcaProjection(Step):
    """Replace the features with the component score columns in `names`, followed by the target.

    `features` are numeric columns, or one array column if `is_vector` is set. Rows with missing values get nulls.
    """

    features: Sequence[str]
    is_vector: bool
    target: str | None
    names: Sequence[str]
    means: Sequence[float]
    loadings: Sequence[Sequence[float]]
    explained_share: float | None

    @classmethod
    def onto(
        cls,
        components: PrincipalComponents,
        df: DataFrame,
        features: Sequence[str],
        target: str | None,
        is_vector: bool = False,
    ) -> PcaProjection:
        reserved_names = set(df.columns) - set(features)
        names = deduplicate_names(
            (f"PC{index + 1}" for index in range(len(components.loadings))),
            reserved_names,
        )
        return cls(
            None,
            "pca",
            features,
            is_vector,
            target,
            names,
            components.means,
            components.loadings,
            components.explained_share,
        )

    @property
    def coordinates(self) -> str:
        """SQL that combines the component score columns into one array."""
        return f"CAST({array(map(quoted, self.names))} AS ARRAY<DOUBLE>)"

    def inputs(self) -> Sequence[str]:
        return self.features

    def touches(self) -> str:
        return "true"

    def attach(self, df: DataFrame) -> DataFrame:
        if not self.names:
            return df
        vector_sql = vector(self.features)
        if self.is_vector:
            input_col = quoted(self.features[0])
            num_features = len(self.means)
            null_vector_sql = f"array_repeat({double(None)}, {num_features})"
            vector_sql = f"IF(size({input_col}) = {num_features}, CAST({input_col} AS ARRAY<DOUBLE>), {null_vector_sql})"
        return df.withColumn(
            _COORDINATES,
            _coordinates(
                expr(vector_sql), np.array(self.means), np.array(self.loadings)
            ),
        )

    def outputs(self) -> Mapping[str, str]:
        return {
            name: f"{_COORDINATES}[{index}]" for index, name in enumerate(self.names)
        }

    def removes(self) -> Sequence[str]:
        return self.features

    def moves_last(self) -> Sequence[str]:
        return [self.target]

    def figures(self) -> dict[str, Any]:
        return {
            "components": len(self.names),
            "variance_explained": self.explained_share,
        }


def fit_exact_pca(
    df: DataFrame,
    vector_sql: str,
    num_features: int,
    num_components: float = DEFAULT_VARIANCE_SHARE,
) -> PrincipalComponents:
    """Fit exact PCA on the complete vectors produced by `vector_sql`. Features are centred but not scaled.

    If `num_components` is below 1, select the fewest components whose cumulative explained variance ratio exceeds it.
    """
    cov = covariance(df, vector_sql, num_features)
    if cov.means is None:
        return PrincipalComponents(0)
    matrix = (
        np.zeros((num_features, num_features)) if cov.matrix is None else cov.matrix
    )
    variances, loadings = principal_axes(matrix, num_components)
    return PrincipalComponents(
        cov.row_count, cov.means.tolist(), loadings, variances, float(np.trace(matrix))
    )


def fit_iterative_pca(
    df: DataFrame,
    vector_sql: str,
    num_features: int,
    count: int,
    tolerance: float = 1e-4,
    max_passes: int = 100,
) -> tuple[PrincipalComponents, int]:
    """Return the top `count` components and the number of passes used, without forming the covariance matrix C.

    Each pass multiplies a thin basis by C, so memory and network I/O are linear, not quadratic, in `num_features`.
    The next basis spans the current eigenvector estimates, their residuals and the previous estimates (Knyazev's LOBPCG).
    Stops when |C v - variance v| <= tolerance * variance for every component, and raises `ConvergenceError` otherwise.
    """
    moments = compute_feature_moments(melt_vectors(df, vector_sql))
    row_count = moments[0].count if moments else 0
    if row_count < 2:
        return PrincipalComponents(row_count), 0
    means = np.array([moments[feature].mean for feature in range(num_features)])
    total_variance = sum(m.sample_deviation**2 for m in moments.values())
    block_size = min(num_features, count + _OVERSAMPLING_DIMENSIONS)
    previous_eigenvectors = np.empty((num_features, 0))
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((num_features, block_size))
    )[0]
    for num_passes in range(1, max_passes + 1):
        cov_times_basis = _multiply_scatter_matrix(df, vector_sql, means, basis) / (
            row_count - 1
        )
        variances, rotation = descending_eigenpairs(basis.T @ cov_times_basis)
        variances = variances[:block_size]
        rotation = rotation[:, :block_size]
        eigenvectors = basis @ rotation
        residuals = cov_times_basis @ rotation - eigenvectors * variances
        thresholds = np.maximum(tolerance * variances[:count], 1e-11 * variances[0])
        if np.all(np.linalg.norm(residuals[:, :count], axis=0) <= thresholds):
            loadings = signed(eigenvectors.T[:count])
            return (
                PrincipalComponents(
                    row_count,
                    means.tolist(),
                    loadings,
                    variances[:count].tolist(),
                    total_variance,
                ),
                num_passes,
            )
        basis = np.linalg.qr(
            np.hstack([eigenvectors, residuals, previous_eigenvectors])
        )[0]
        previous_eigenvectors = eigenvectors
    raise ConvergenceError(
        f"The first {count} principal components did not converge in {max_passes} passes"
    )


def fit_projection(
    df: DataFrame,
    features: Sequence[str],
    target: str | None = None,
    num_components: float = DEFAULT_VARIANCE_SHARE,
) -> tuple[FittedStage, PrincipalComponents]:
    """Fit a PCA projection on the rows with no missing feature values."""
    components = fit_exact_pca(df, vector(features), len(features), num_components)
    return (
        FittedStage(
            "dimensionality",
            (PcaProjection.onto(components, df, list(features), target),),
        ),
        components,
    )


def _multiply_scatter_matrix(
    df: DataFrame, vector_sql: str, means: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    def multiply_batch(rows: np.ndarray) -> np.ndarray:
        centred = rows - means
        return centred.T @ (centred @ basis)

    return sum_over_rows(df, vector_sql, basis.shape, multiply_batch)


def _coordinates(vector_col: Column, means: np.ndarray, loadings: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        projected = (to_matrix(vectors) - means) @ loadings.T
        return to_lists(projected.ravel(), np.full(len(projected), len(loadings)))

    return project(vector_col)
