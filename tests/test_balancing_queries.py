"""Tests for the randomized queries: exact row counts, sample geometry and persisted outputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose

from prepspark import Output
from prepspark.queries import balancing, runs
from prepspark.queries.columns import GAUGES
from tests import brute_force
from tests.support import assert_same_rows, load


def load_complete_inspections(data_dir: str) -> pd.DataFrame:
    return (
        load(data_dir, "inspections")
        .set_index("inspection_id")
        .dropna(subset=[*GAUGES, "defect"])
    )


def read_output_dataset(spark, job_dir: str) -> pd.DataFrame:
    return pd.read_parquet(Output(spark, job_dir).current().path("dataset"))


def assert_valid_smote(
    result: pd.DataFrame, features: pd.DataFrame, labels: pd.Series
) -> None:
    class_sizes = labels.value_counts()
    assert (
        result[labels.name].value_counts().to_dict()
        == class_sizes.where(class_sizes < 2, class_sizes.max()).to_dict()
    )
    originals = result[~result.synthetic]
    synthetic = result[result.synthetic]
    assert sorted(originals.base_id) == sorted(features.index)
    assert originals.neighbour_id.isna().all() and originals.gap.isna().all()
    assert_allclose(
        np.stack(originals.features), features.loc[originals.base_id], atol=1e-9
    )

    bases = features.loc[synthetic.base_id].to_numpy()
    neighbours = features.loc[synthetic.neighbour_id].to_numpy()
    interpolated = bases + synthetic.gap.to_numpy()[:, None] * (neighbours - bases)
    assert_allclose(np.stack(synthetic.features), interpolated, atol=1e-9)
    assert synthetic.gap.between(0, 1, inclusive="left").all()
    assert abs(synthetic.gap.mean() - 0.5) < 1.5 / np.sqrt(len(synthetic))
    assert (synthetic.base_id != synthetic.neighbour_id).all()
    for source_ids in (synthetic.base_id, synthetic.neighbour_id):
        assert labels.loc[source_ids].tolist() == synthetic[labels.name].tolist()
    nearest = {
        k: v
        for _, group in features.groupby(labels)
        for k, v in brute_force.neighbours(group).items()
    }
    max_distances = np.array([nearest[base_id][-1][0] for base_id in synthetic.base_id])
    assert (np.linalg.norm(neighbours - bases, axis=1) <= max_distances + 1e-9).all()


def test_oversample_minority(spark, data_dir, job_dir):
    passengers = load(data_dir, "passengers")
    class_sizes = passengers.survived.value_counts()

    result = balancing.oversample_minority(spark, data_dir, job_dir).toPandas()

    assert sorted(result.passenger_id) == sorted(passengers.passenger_id)
    assert (result[result.survived != class_sizes.idxmin()].copies == 1).all()
    assert set(result.dropna().class_rows) == {class_sizes.max()}
    assert (
        result.groupby("survived", dropna=False).copies.transform("sum")
        == result.class_rows
    ).all()
    output_df = read_output_dataset(spark, job_dir)
    assert (
        list(output_df.columns) == list(passengers.columns)
        and len(output_df) == result.copies.sum()
    )


def test_undersample_majority(spark, data_dir, job_dir):
    class_sizes = load(data_dir, "inspections").defect.value_counts()

    result = balancing.undersample_majority(spark, data_dir, job_dir).toPandas()

    assert result[result.defect != class_sizes.idxmax()].kept.all()
    assert result[result.defect == class_sizes.idxmax()].kept.sum() == class_sizes.min()
    assert (
        result.groupby("defect", dropna=False).kept.transform("sum")
        == result.class_rows
    ).all()
    assert sorted(read_output_dataset(spark, job_dir).inspection_id) == sorted(
        result[result.kept].inspection_id
    )


def test_undersample_all_classes(spark, data_dir, job_dir):
    passengers = load(data_dir, "passengers")
    class_sizes = passengers.travel_class.value_counts()

    result = balancing.undersample_all_classes(spark, data_dir, job_dir).toPandas()

    assert len(result) == len(passengers)
    assert result.groupby("travel_class").kept.sum().tolist() == [
        class_sizes.min()
    ] * len(class_sizes)
    assert not result[result.travel_class.isna()].kept.any()
    assert (
        result.groupby("travel_class", dropna=False).kept.transform("sum")
        == result.class_rows
    ).all()
    assert sorted(read_output_dataset(spark, job_dir).passenger_id) == sorted(
        result[result.kept].passenger_id
    )


def test_smote_neighbours_match_brute_force(spark, data_dir):
    inspections = load_complete_inspections(data_dir)
    expected = [
        (base_id, rank, defect, neighbour_id, distance)
        for defect, group in inspections.groupby("defect")
        if defect != inspections.defect.value_counts().idxmax()
        for base_id, nearest in brute_force.neighbours(group[GAUGES]).items()
        for rank, (distance, neighbour_id) in enumerate(nearest, 1)
    ]
    assert_same_rows(balancing.smote_neighbours(spark, data_dir).collect(), expected)


def test_smote_balance(spark, data_dir, job_dir):
    inspections = load_complete_inspections(data_dir)

    result = balancing.smote_balance(spark, data_dir, job_dir).toPandas()

    assert_valid_smote(result, inspections[GAUGES], inspections.defect)
    assert list(read_output_dataset(spark, job_dir).columns[-33:]) == [
        *GAUGES,
        "defect",
    ]
    num_singleton_classes = (inspections.defect.value_counts() == 1).sum()
    assert (
        len(Output(spark, job_dir).current().read_records("warnings"))
        == num_singleton_classes
    )


def test_smote_after_preparation(spark, data_dir):
    passengers = (
        load(data_dir, "passengers")
        .set_index("passenger_id")
        .dropna(subset=["survived", "sex"])
    )
    imputed = passengers[["travel_class", "age", "fare"]].pipe(
        lambda df: df.fillna(df.median())
    )
    features = (imputed - imputed.median()) / (
        imputed.quantile(0.75) - imputed.quantile(0.25)
    ).replace(0, 1)
    features.insert(0, "sex", passengers.sex.astype("category").cat.codes)
    assert_valid_smote(
        balancing.smote_after_preparation(spark, data_dir).toPandas(),
        features,
        passengers.survived,
    )


def test_rows_are_written_in_shuffled_order(spark, data_dir, job_dir):
    result = (
        balancing.shuffle_rows(spark, data_dir, job_dir)
        .toPandas()
        .sort_values("row_no")
    )

    num_rows = len(load(data_dir, "passengers"))
    ranks = result.passenger_id.rank().to_numpy()
    assert read_output_dataset(spark, job_dir).row_no.tolist() == list(
        range(1, num_rows + 1)
    )
    assert abs(np.corrcoef(result.row_no, ranks)[0, 1]) < 5 / np.sqrt(num_rows)
    assert abs(np.corrcoef(ranks[1:], ranks[:-1])[0, 1]) < 5 / np.sqrt(num_rows)


def test_balanced_inspections_job(spark, data_dir, job_dir):
    inspections = (
        load(data_dir, "inspections")
        .set_index("inspection_id")
        .sort_index()
        .dropna(subset="defect")
    )
    features = brute_force.standardise(
        inspections[GAUGES].fillna(inspections[GAUGES].median())
    )
    scores = brute_force.compute_f_scores(features, inspections.defect)
    selected = sorted(scores.fillna(-1).sort_values(kind="stable").index[-16:])
    class_sizes = inspections.defect.value_counts()

    result = (
        runs.prepare_inspections_balanced(spark, data_dir, job_dir)
        .toPandas()
        .sort_values("inspection_id")
    )

    assert {tuple(names) for names in result.selected} == {tuple(selected)}
    assert_allclose(np.stack(result.features), features[selected], atol=1e-9)
    assert (
        result.defect_code.tolist()
        == inspections.defect.astype("category").cat.codes.tolist()
    )
    oversampled_sizes = class_sizes.to_dict() | {
        class_sizes.sort_index().idxmin(): class_sizes.max()
    }
    assert (
        result.class_rows.tolist() == inspections.defect.map(oversampled_sizes).tolist()
    )
    assert (
        result.groupby("defect_code").copies.transform("sum") == result.class_rows
    ).all()
    assert list(read_output_dataset(spark, job_dir).columns) == [
        "inspection_id",
        *selected,
        "defect",
    ]
