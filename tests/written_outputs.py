"""Checks that validate each built-in job's output files against its input data and returned result."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
import pytest
from prepspark.sources.outputs import Version
from tests.support import load


@dataclass
class JobOutput:
    """Read a job's output tables and reports by name as pandas DataFrames."""

    version: Version

    def __getitem__(self, name: str) -> pd.DataFrame:
        if self.version.holds(f"{name}.json"):
            return pd.DataFrame(self.version.read_records(name))
        return pd.read_parquet(self.version.path(name))


OUTPUT_CHECKS: dict[str, Callable[[JobOutput, pd.DataFrame, str], None]] = {}


def register_output_check(*job_names: str) -> Callable:
    return lambda check: OUTPUT_CHECKS.update(dict.fromkeys(job_names, check))


@register_output_check("upload_intake")
def statuses_and_rows(output, result, data_dir):
    status = output["status"]
    loaded = result[(result.status == "loaded") & (result.row_count > 0)]
    assert sorted(status.upload_id) == sorted(load(data_dir, "uploads").upload_id)
    assert (status.error.isna() == (status.status == "loaded")).all()
    assert output["rows"].upload_id.value_counts().to_dict() == dict(
        zip(loaded.upload_id, loaded.row_count)
    )


@register_output_check("uploads_plan_validation")
def accepted_and_refused_steps(output, result, data_dir):
    steps = pd.concat([output["accepted"].assign(verdict="ok"), output["refused"]])
    assert sorted(zip(steps.step_id, steps.verdict)) == sorted(
        zip(result.step_id, result.verdict)
    )


@register_output_check("csv_load_validated")
def typed_rows_and_quarantine(output, result, data_dir):
    invalid_rows = result[~result.status.isin(["ok", "header", "empty"])].merge(
        load(data_dir, "manifest_lines")
    )
    quarantined_rows = output["quarantine"][["file_name", "line_text", "reason"]]
    assert sorted(quarantined_rows.values.tolist()) == sorted(
        invalid_rows[["file_name", "line_text", "status"]].values.tolist()
    )
    assert len(output["dataset"]) == (result.status == "ok").sum()
    assert output["dataset"].fare.sum() == pytest.approx(result.fare.sum())


@register_output_check("encode_label")
def mappings(output, result, data_dir):
    for name in ("sex", "hometown", "ticket", "full_name"):
        categories = sorted(load(data_dir, "passengers")[name].dropna().unique())
        assert dict(zip(output[name].encoded, output[name].category)) == dict(
            enumerate(categories)
        )


@register_output_check("encode_onehot")
def flags_in_place_of_their_sources(output, result, data_dir):
    passthrough_columns = list(
        load(data_dir, "passengers").drop(columns=["port", "occupation"])
    )
    dataset = output["dataset"].sort_values("passenger_id")
    assert list(dataset)[: len(passthrough_columns)] == passthrough_columns
    assert (
        dataset.drop(columns=passthrough_columns).values.tolist()
        == result.sort_values("passenger_id")["flags"].tolist()
    )


@register_output_check("outlier_drop_rows")
def kept_rows_and_losses(output, result, data_dir):
    assert list(output["dataset"]) == list(load(data_dir, "inspections"))
    assert sorted(output["dataset"].inspection_id) == sorted(
        result.inspection_id[result.kept]
    )
    drop_actions = output["actions"].query("rows_dropped > 0")
    assert (
        dict(zip(drop_actions.column_name, drop_actions.rows_dropped))
        == result.dropped_by.value_counts().to_dict()
    )


@register_output_check("profile_only_run")
def full_profile(output, result, data_dir):
    passengers = load(data_dir, "passengers")
    profile = output["profile"].set_index("column_name")
    assert (
        list(profile.index) == list(passengers)
        and profile.data_type["fare"] == "double"
    )
    assert profile.median_value["fare"] == pytest.approx(
        passengers.fare.median(), abs=1e-4
    )
    assert passengers.port.mode()[0] in str(profile.top_values["port"])
    assert output["summary"].duplicate_rows[0] == passengers.duplicated().sum()


@register_output_check("scale_standard", "scale_minmax", "scale_log")
def fitted_scalers(output, result, data_dir):
    table_by_key = {
        "inspection_id": "inspections",
        "l_orderkey": "lineitem",
        "reading_id": "air_readings",
    }
    input_pdf = load(data_dir, table_by_key[result.columns[0]])
    actions = output["actions"].set_index("column_name")
    assert len(actions) >= 4
    for name, (strategy, *fitted_params) in actions.iterrows():
        x = input_pdf[name]
        expected = {
            "standard_scaler": [x.mean(), x.std(ddof=0)],
            "minmax_scaler": [x.min(), x.max()],
            "log_transform": [0 if x.min() > 0 else 1 - x.min()],
        }
        assert fitted_params == pytest.approx(expected[strategy])


@register_output_check("action_log")
def the_log(output, result, data_dir):
    columns = ["step_no", "strategy", "affected", "rows_after"]
    assert output["actions"][columns].values.tolist() == result[columns].values.tolist()


@register_output_check(
    "oversample_minority", "undersample_majority", "undersample_all_classes"
)
def sampled_rows_and_classes_before(output, result, data_dir):
    _, target_column, sample_count_column, _ = result
    assert len(output["dataset"]) == result[sample_count_column].sum()
    assert (
        dict(zip(output["before"].label, output["before"].class_count))
        == result[target_column].value_counts().to_dict()
    )


@register_output_check("smote_balance", "smote_after_preparation")
def synthetic_rows_and_classes(output, result, data_dir):
    classes = output["classes"].set_index("label")
    labels = result.iloc[:, 0]
    assert len(output["dataset"]) == len(result)
    assert (
        classes.count_before.to_dict()
        == labels[~result.synthetic].value_counts().to_dict()
    )
    assert classes.count_after.to_dict() == labels.value_counts().to_dict()


@register_output_check(
    "prepare_air_regression",
    "prepare_auto_regression",
    "prepare_clustering_features",
    "prepare_inspections_balanced",
    "prepare_passengers_table",
    "stage_summary",
)
def dataset_stages_and_preparation(output, result, data_dir):
    stages = output["stages"]
    dataset = output["dataset"]
    last_stage = stages.iloc[-1]
    assert (
        last_stage.row_count,
        last_stage.column_count,
        last_stage.missing_cells,
    ) == (*dataset.shape, dataset.isna().sum().sum())
    assert list(stages.rows_before[1:]) == list(stages.row_count[:-1])
    assert ((stages.status == "skipped") == stages.skip_reason.notna()).all()
    assert len(output["actions"]) and output.version.holds("preparation")
