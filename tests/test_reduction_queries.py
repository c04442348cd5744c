"""Tests for the PCA and correlation queries against NumPy reference results."""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose
from prepspark.queries import advice, runs
from prepspark.queries.columns import NUM_BANDS, GAUGES, MEASURES
from tests import brute_force
from tests.support import assert_same_rows, load, values


def load_gauges(data_dir: str) -> pd.DataFrame:
    return load(data_dir, "inspections").set_index("inspection_id").sort_index()[GAUGES]


def load_complete_spectra(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    spectra = load(data_dir, "spectra").sort_values("spectrum_id")
    complete_spectra = spectra[
        [
            v is not None and len(v) == NUM_BANDS and np.isfinite(v).all()
            for v in spectra.bands
        ]
    ]
    return complete_spectra, np.stack(complete_spectra.bands).astype(float)


def test_clustering_features(spark, data_dir):
    imputed = load_gauges(data_dir).pipe(lambda pdf: pdf.fillna(pdf.median()))
    features = brute_force.standardise(
        imputed.apply(lambda x: x.clip(*brute_force.bounds(x)))
    ).to_numpy()
    num_components = brute_force.count_components_for_variance(
        brute_force.compute_principal_components(features)[0], 0.95
    )

    actual = values(
        runs.prepare_clustering_features(spark, data_dir), "components", "inspection_id"
    )

    assert_allclose(actual, brute_force.projected(features, num_components), atol=1e-6)


def test_suggest_reduction(spark, data_dir):
    features = {
        "inspections": GAUGES,
        "air_readings": MEASURES[:-1],
        "lineitem": ["l_quantity", "l_discount", "l_tax"],
    }
    expected = []
    for table, columns in features.items():
        pdf = load(data_dir, table)[columns]
        width = len(columns) + 1
        num_correlated_pairs = int(np.triu(pdf.corr().abs() > 0.8, 1).sum())
        is_redundant = (
            width >= 15
            and num_correlated_pairs > 0.3 * len(columns) * (len(columns) - 1) / 2
        )
        suggestion = (
            ("none", None)
            if width < 10
            else ("pca", None) if is_redundant else ("select_k_best", width // 2)
        )
        expected.append(
            (table, width, len(pdf) < 10 * width, num_correlated_pairs, *suggestion)
        )
    assert_same_rows(advice.suggest_reduction(spark, data_dir).collect(), expected)
