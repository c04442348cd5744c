"""NumPy reference implementations of operators that SQL can't express. For small tables only."""

from __future__ import annotations

import numpy as np
import pandas as pd


def compute_principal_components(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained variances and sign-normalised unit components from an SVD of the centred rows."""
    _, singular_values, components = np.linalg.svd(
        rows - rows.mean(axis=0), full_matrices=False
    )
    max_abs_indices = np.abs(components).round(9).argmax(axis=1)
    signs = np.sign(components[np.arange(len(components)), max_abs_indices])
    return singular_values**2 / (len(rows) - 1), components * signs[:, None]


def count_components_for_variance(variances: np.ndarray, variance_ratio: float) -> int:
    return int(np.argmax(np.cumsum(variances) / variances.sum() > variance_ratio)) + 1


def projected(rows: np.ndarray, num_components: int) -> np.ndarray:
    return (rows - rows.mean(axis=0)) @ compute_principal_components(rows)[1][
        :num_components
    ].T


def bounds(x: pd.Series) -> list[float]:
    """Return Tukey's fences to four decimals, adding an epsilon to round half away from zero."""
    q1, q3 = x.astype(float).quantile([0.25, 0.75])
    return [
        np.round(fence + np.sign(fence) * 1e-9, 4)
        for fence in (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    ]


def standardise(df: pd.DataFrame) -> pd.DataFrame:
    shifted = df - df.iloc[0]
    return (shifted - shifted.mean()) / shifted.std(ddof=0).replace(0, 1)


def compute_f_scores(df: pd.DataFrame, labels: pd.Series) -> pd.Series:
    class_means = df.groupby(labels).transform("mean")
    num_classes = labels.nunique()
    ss_between = ((class_means - df.mean()) ** 2).sum()
    ss_within = ((df - class_means) ** 2).sum()
    return (
        ss_between / (num_classes - 1) / (ss_within / (len(df) - num_classes))
    ).round(4)


def neighbours(df: pd.DataFrame, k: int = 5) -> dict[int, list[tuple[float, int]]]:
    """Map each row index to the (distance, index) pairs of its `k` nearest neighbours, excluding itself."""
    ids, points = df.index.tolist(), df.to_numpy()
    neighbours_by_id = {}
    for row_id, point in zip(ids, points):
        distances = np.sqrt(sum(np.square(points - point).T))
        neighbours_by_id[row_id] = sorted(
            (float(d), other_id)
            for d, other_id in zip(distances, ids)
            if other_id != row_id
        )[:k]
    return neighbours_by_id
