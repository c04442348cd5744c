"""Test batch upload preparation against a per-upload pandas reference and hand-computed expected values."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from prepspark import Output, Rules, prepare_uploads
from prepspark.functions.requests import COLUMN_STRATEGIES, NUMERIC_ONLY_STRATEGIES
from prepspark.functions.rounding import ratio
from prepspark.queries import uploads as queries
from prepspark.sources.tables import read_raw_table, create_small_table
from prepspark.uploads.balancing import balance_uploads
from prepspark.uploads.datasets import Datasets
from tests.single_upload import (
    Upload,
    parse_upload,
    iter_uploads,
    get_numeric_columns,
    select_steps_by_rule,
    apply_steps,
)
from tests.support import assert_same_rows, load


def read_published_tables(spark, job_dir: str, *names: str) -> list[pd.DataFrame]:
    return [
        pd.read_parquet(Output(spark, job_dir).current().path(name)) for name in names
    ]


def cells(pdf: pd.DataFrame) -> list[tuple]:
    return list(pdf.astype(object).where(pdf.notna(), None).itertuples(name=None))


def own_steps(
    upload: Upload, pdf: pd.DataFrame, stage: str, steps: pd.DataFrame
) -> dict | None:
    """Return the upload's applicable steps for this stage, or None if it requested no valid steps."""
    column_no_by_name = {
        name: column_no for column_no, name in reversed(upload.names.items())
    }
    stage_steps = steps[
        (steps.upload_id == upload.upload_id)
        & (steps.stage == stage)
        & steps.column_name.isin(column_no_by_name)
    ]
    latest_steps = stage_steps.sort_values("step_id").drop_duplicates(
        "column_name", keep="last"
    )
    valid_steps = latest_steps[latest_steps.strategy.isin(COLUMN_STRATEGIES[stage])]
    if valid_steps.empty:
        return None
    return {
        column_no: strategy
        for column_no, strategy in zip(
            valid_steps.column_name.map(column_no_by_name), valid_steps.strategy
        )
        if column_no
        in (
            get_numeric_columns(pdf)
            if (stage, strategy) in NUMERIC_ONLY_STRATEGIES
            else pdf
        )
    }


def test_reports_every_upload_when_all_fail_to_load(spark, odd_dir, job_dir):
    uploads_df, lines_df, steps_df = (
        read_raw_table(spark, odd_dir, name)
        for name in ("uploads", "upload_lines", "plan_steps")
    )
    version = prepare_uploads(
        uploads_df, lines_df.where("line_no > 0"), steps_df, job_dir
    )
    assert (
        version.read_table("reports").where("error IS NOT NULL").count()
        == uploads_df.count()
    )
    assert (
        version.read_table("dataset").isEmpty()
        and version.read_table("charts").isEmpty()
    )


@pytest.fixture(scope="module")
def by_hand(spark, tmp_path_factory) -> dict[str, pd.DataFrame]:
    """Run one job over small test files and return its published tables, indexed by test case name."""
    rng = np.random.default_rng(6)
    is_minority = np.arange(40) < 10
    port_lines = ["port,zip,size", '"a,b",007,s', "NA,010,l", "A,011,m"]
    port_steps = [
        ("encoding", "port", "onehot"),
        ("encoding", "size", "label"),
        ("transformation", "size", "minmax_scaler"),
    ]
    imbalanced_lines = [
        "x,label",
        *(f"{x},{'rare' if x >= 20 else 'usual'}" for x in (*range(8), 20, 30)),
    ]
    scaling_steps = [("transformation", "x", "standard_scaler")]
    wide_pdf = pd.DataFrame(
        {f"f{n}": rng.normal(size=40) + 9 * is_minority * (n % 2) for n in range(10)}
    ).assign(label=is_minority)
    collinear_pdf = pd.DataFrame(
        {
            "label": is_minority,
            "row_id": range(40),
            **{f"f{n}": np.arange(40) - 19.5 for n in range(16)},
        }
    )
    cases = {
        "encoded_first": (["encoding", "transformation"], port_lines, port_steps),
        "scaled_first": (["transformation", "encoding"], port_lines, port_steps),
        # This file is intentionally malformed.
        "broken": (["encoding"], [*port_lines, '"open'], port_steps),
        "sampled_first": (
            ["sampling", "transformation"],
            imbalanced_lines,
            scaling_steps,
        ),
        "sampled_last": (
            ["transformation", "sampling"],
            imbalanced_lines,
            scaling_steps,
        ),
        "interpolated": (
            ["sampling"],
            ["x,label", *(f"{x * x},{x < 6}" for x in range(60))],
            [],
        ),
        "selected": (
            ["dimensionality", "sampling"],
            wide_pdf.to_csv(index=False).splitlines(),
            [],
        ),
        "projected": (
            ["dimensionality"],
            collinear_pdf.to_csv(index=False).splitlines(),
            [],
        ),
        "no_target": (
            ["encoding", "sampling"],
            imbalanced_lines,
            [("encoding", "label", "onehot")],
        ),
        "by_rule": (
            ["profiling", "imputation", "encoding"],
            ["y,x,c", "0,1,a", "1,NA,b", "0,2,c", "1,3,a"],
            [],
        ),
        "many_values": (
            ["encoding"],
            ["v", *(f"v{n:04d}" for n in range(1_500))],
            [("encoding", "v", "onehot")],
        ),
    }
    indexed_cases = list(enumerate(cases.values()))
    steps = [
        (upload_id, *step)
        for upload_id, (_, _, upload_steps) in indexed_cases
        for step in upload_steps
    ]
    version = prepare_uploads(
        create_small_table(
            spark,
            [
                (upload_id, "file", "a.csv", "classification", str(stages))
                for upload_id, (stages, _, _) in indexed_cases
            ],
            "upload_id LONG, source_kind STRING, file_name STRING, learning_objective STRING, requested_stages STRING",
        ),
        create_small_table(
            spark,
            [
                (upload_id, *line)
                for upload_id, (_, lines, _) in indexed_cases
                for line in enumerate(lines)
            ],
            "upload_id LONG, line_no LONG, line_text STRING",
        ),
        create_small_table(
            spark,
            [(step_id, *step) for step_id, step in enumerate(steps)],
            "step_id LONG, upload_id LONG, stage STRING, column_name STRING, strategy STRING",
        ),
        str(tmp_path_factory.mktemp("by-hand")),
        Rules(smote_from_rows=50),
    )
    table_names = ("dataset", "reports", "stages", "actions", "charts")
    tables = {name: pd.read_parquet(version.path(name)) for name in table_names}
    tables["dataset"] = tables["dataset"].sort_values(["line_no", "copy_no"])
    return {
        name: table.set_index(table.upload_id.map(dict(enumerate(cases))))
        for name, table in tables.items()
    }


def get_output_lines(tables, case_name: str) -> list[str]:
    return tables["dataset"].line_text[case_name].tolist()


def parse_first_column(lines: list[str]) -> np.ndarray:
    return np.array([float(line.split(",")[0]) for line in lines])


def test_respects_stage_order_and_isolates_parse_errors(by_hand):
    for name, sizes in {
        "encoded_first": ["1.0", "0.0", "0.5"],
        "scaled_first": ["2", "0", "1"],
    }.items():
        rows = map(",".join, zip(["007", "010", "011"], sizes, ["0,1", "0,0", "1,0"]))
        assert get_output_lines(by_hand, name) == ['zip,size,port_A,"port_a,b"', *rows]
    assert sorted(by_hand["actions"].verdict["scaled_first"]) == [
        "ok",
        "ok",
        "wrong_type",
    ]
    assert (
        by_hand["reports"].status["broken"] == "parse_error"
        and "broken" not in by_hand["dataset"].index
    )


def test_sampling_runs_in_requested_stage_order(by_hand):
    sampled_first, sampled_last = (
        parse_first_column(get_output_lines(by_hand, name)[1:])
        for name in ("sampled_first", "sampled_last")
    )
    assert len(sampled_first) == len(sampled_last) == 16
    assert (
        sampled_first.mean() == pytest.approx(0, abs=1e-12)
        and sampled_last.mean() > 0.4
    )


def test_large_upload_is_oversampled_with_smote(by_hand):
    synthetic_values = parse_first_column(
        by_hand["dataset"].query("copy_no > 0").line_text["interpolated"]
    )
    assert (
        len(set(synthetic_values)) == 48
        and 0 < synthetic_values.min() < synthetic_values.max() < 25
    )
    stages = by_hand["stages"].loc["interpolated"]
    assert dict(zip(stages.stage, stages.strategy)) == {
        "profiling": None,
        "sampling": "smote",
    }


def test_wide_uploads_use_feature_selection_or_pca(by_hand):
    selected = get_output_lines(by_hand, "selected")
    projected = get_output_lines(by_hand, "projected")
    assert selected[0] == "f1,f3,f5,f7,f9,label"
    assert [
        sum(line.endswith(label) for line in selected) for label in ("True", "False")
    ] == [30, 30]
    assert projected[0] == "row_id,PC1,label"
    assert [float(line.split(",")[1]) for line in projected[1:]] == pytest.approx(
        4 * (np.arange(40) - 19.5)
    )


def test_dropped_target_is_reported_as_skip_reason(by_hand):
    assert by_hand["stages"].skip_reason["no_target"].dropna().tolist() == [
        "There is no target column"
    ]


def test_onehot_encodes_all_categories_of_high_cardinality_column(by_hand):
    header, *rows = get_output_lines(by_hand, "many_values")
    assert header.count(",") == 1_499 and [
        row.split(",").index("1") for row in rows
    ] == list(range(1_500))


def test_missing_steps_fall_back_to_rules_and_results_are_reported(by_hand):
    assert get_output_lines(by_hand, "by_rule") == [
        "y,x,c_a,c_b,c_c",
        "0,1,1,0,0",
        "1,2,0,1,0",
        "0,2,0,0,1",
        "1,3,1,0,0",
    ]
    stages = by_hand["stages"].loc["by_rule"].sort_values("stage_no")
    assert stages[["status", "columns_after", "missing_after"]].values.tolist() == [
        ["completed", 3, 1],
        ["completed", 3, 0],
        ["completed", 5, 0],
    ]
    report = by_hand["reports"].loc["by_rule"]
    assert list(map(str, report.quality_before.values())) == [
        "22.9",
        "25.0",
        "19.7",
        "25.0",
        "92.6",
        "Excellent",
    ]
    assert list(map(str, report.quality_after.values())) == [
        "25.0",
        "25.0",
        "21.0",
        "25.0",
        "96.0",
        "Excellent",
    ]
    bars = by_hand["charts"].loc["by_rule"].sort_values("bin_no")
    assert bars[["category", "value_count", "height"]].values.tolist() == [
        ["a", 2, 1],
        ["b", 1, 0.5],
        ["c", 1, 0.5],
    ]
    scaling_bins = (
        by_hand["charts"]
        .loc["encoded_first"]
        .query("stage == 'transformation' and value_count > 0")
    )
    assert scaling_bins.sort_values(
        ["phase", "bin_no"]
    ).left_edge.tolist() == pytest.approx([0, 0.5, 11 / 12, 0, 1, 11 / 6])


def test_rule_based_preparation_matches_pandas_for_each_upload(
    spark, data_dir, job_dir
):
    actual = queries.uploads_prepare_auto(spark, data_dir, job_dir).collect()

    expected, strategy_counts = [], Counter()
    for upload in iter_uploads(data_dir):
        pdf, text_columns = upload.frame, set(upload.frame) - set(
            get_numeric_columns(upload.frame)
        )
        excluded_columns = [
            *upload.identifiers(),
            *(
                column_no
                for column_no in get_numeric_columns(pdf)
                if upload.names[column_no] == "outcome"
            ),
        ]
        for stage in ("imputation", "encoding", "transformation"):
            steps = select_steps_by_rule(
                pdf, stage, None, excluded_columns, text_columns
            )
            pdf = apply_steps(pdf, stage, steps)
            strategy_counts.update(steps.values())
        expected += [
            (upload.upload_id, line_no, features) for line_no, *features in cells(pdf)
        ]
    assert_same_rows(actual, expected)
    actions, categories, reports, charts = read_published_tables(
        spark, job_dir, "actions", "categories", "reports", "charts"
    )
    assert Counter(actions.strategy[actions.strategy != "keep"]) == strategy_counts
    assert categories.groupby(
        ["upload_id", "column_no"]
    ).share.sum().tolist() == pytest.approx(
        [1]
        * (
            strategy_counts["label"]
            + strategy_counts["onehot"]
            + strategy_counts["frequency"]
        )
    )
    assert set(reports.upload_id[reports.error.isna()]) == {
        upload.upload_id for upload in iter_uploads(data_dir)
    }
    assert set(charts.stage) == {"encoding", "transformation"} and set(
        charts.phase
    ) == {"before", "after"}


def test_pca_matches_numpy_for_each_upload(spark, data_dir, job_dir):
    actual = (
        queries.uploads_pca_project(spark, data_dir, job_dir)
        .toPandas()
        .sort_values("line_no")
    )

    dataset, reports = (
        table.set_index("upload_id")
        for table in read_published_tables(spark, job_dir, "dataset", "reports")
    )
    uploads = [
        upload
        for upload in iter_uploads(data_dir)
        if upload.objective is not None and len(upload.frame)
    ]
    assert set(actual.upload_id) == {upload.upload_id for upload in uploads}
    for upload in uploads:
        upload_rows = actual[actual.upload_id == upload.upload_id]
        features = upload.frame[upload.features()]
        assert list(upload_rows.line_no) == list(upload.frame.index) and set(
            upload_rows.target_no
        ) == {upload.target()}
        centred = (
            (features - features.mean())
            .fillna(0)
            .loc[:, features.nunique() > 1]
            .to_numpy()
        )
        if not centred.size:
            assert (
                upload_rows.variance_explained.isna().all()
                and reports.skip_reason[upload.upload_id]
            )
            continue
        _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
        cumulative_variance_ratio = np.cumsum(singular_values**2) / np.sum(
            singular_values**2
        )
        axes = axes[
            : np.searchsorted(cumulative_variance_ratio, 0.95, side="right") + 1
        ]
        axes *= np.sign(
            [[axis[np.argmax(abs(axis) >= abs(axis).max() - 1e-9)]] for axis in axes]
        )
        assert np.stack(upload_rows.components) == pytest.approx(
            centred @ axes.T, abs=1e-6
        )
        assert upload_rows.variance_explained.to_numpy() == pytest.approx(
            cumulative_variance_ratio[len(axes) - 1]
        )
        header = parse_upload(0, dataset.loc[[upload.upload_id]]).names.values()
        assert list(header) == [
            *(f"PC{n + 1}" for n in range(len(axes))),
            upload.names[upload.target()],
        ]


def test_balances_classes_for_each_upload(spark, data_dir, job_dir):
    tables = [
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("uploads", "upload_lines")
    ]
    objectives_df = tables[0].selectExpr(
        "upload_id", "IF(upload_id = 2, '', 'classification') AS learning_objective"
    )
    actual = balance_uploads(
        objectives_df, Datasets(tables[1]), job_dir, Rules(smote_from_rows=20)
    ).toPandas()

    dataset, reports = read_published_tables(spark, job_dir, "dataset", "reports")
    assert (dataset.line_no > 0).sum() == len(actual) == reports.rows_after.sum()
    assert (
        reports.strategy.isna() == reports.skip_reason.notna()
    ).all() and "smote" in set(reports.strategy)
    for upload in iter_uploads(data_dir):
        upload.objective = (
            None
            if upload.objective is None or upload.upload_id == 2
            else "classification"
        )
        upload_rows = actual[actual.upload_id == upload.upload_id]
        if not upload.has_classes():
            assert upload_rows.empty
            continue
        labels = upload.frame[upload.target()].dropna()
        features = upload.frame.loc[labels.index, upload.features()].pipe(
            lambda x: x.fillna(x.median()).fillna(0)
        )
        class_counts = labels.value_counts().sort_index()
        if ratio(int(class_counts.max()), int(class_counts.min()), 2) > 1.5:
            class_counts[
                (
                    class_counts > 1
                    if len(labels) >= 20
                    else class_counts.index == class_counts.idxmin()
                )
            ] = class_counts.max()
        assert sorted(upload_rows.base_line[~upload_rows.added]) == list(
            labels.index
        ) and set(upload_rows.target_no) == {upload.target()}
        assert (
            upload_rows.base_line.map(labels).value_counts().to_dict()
            == class_counts.to_dict()
        )
        assert list(upload_rows.class_rows) == list(
            upload_rows.base_line.map(labels).map(class_counts)
        )
        assert list(upload_rows.gap.notna()) == list(
            upload_rows.added & (len(labels) >= 20)
        )
        for row in upload_rows.itertuples():
            expected = base = features.loc[row.base_line]
            if not pd.isna(row.gap):
                candidates = features[labels == labels[row.base_line]].drop(
                    row.base_line
                )
                distances = np.sqrt(np.square(candidates - base).sum(axis=1))
                assert (
                    distances[row.neighbour_line] <= distances.nsmallest(5).max() + 1e-9
                )
                expected = base + row.gap * (candidates.loc[row.neighbour_line] - base)
            assert list(row.features) == pytest.approx(list(expected), abs=1e-9)


def test_undersamples_majority_class_for_each_upload(spark, data_dir, job_dir):
    actual = (
        queries.uploads_undersample(spark, data_dir, job_dir)
        .toPandas()
        .sort_values("line_no")
    )

    dataset, reports = read_published_tables(spark, job_dir, "dataset", "reports")
    uploads = [upload for upload in iter_uploads(data_dir) if upload.has_classes()]
    assert (
        set(actual.upload_id) == {upload.upload_id for upload in uploads}
        and not actual.kept.all()
    )
    assert set(reports.upload_id[reports.skip_reason.isna()]) == set(
        actual.upload_id[~actual.kept]
    )
    for upload in uploads:
        upload_rows = actual[actual.upload_id == upload.upload_id].set_index("line_no")
        labels = upload.frame[upload.target()]
        class_counts = labels.value_counts().sort_index()
        if ratio(int(class_counts.max()), int(class_counts.min()), 2) > 1.5:
            class_counts[class_counts.idxmax()] = class_counts.min()
        assert (
            labels[upload_rows.kept].value_counts().to_dict() == class_counts.to_dict()
            and upload_rows.kept[labels.isna()].all()
        )
        assert list(upload_rows.class_rows) == list(
            labels.map(class_counts).fillna(labels.isna().sum())
        )
        published_upload = parse_upload(
            0, dataset[dataset.upload_id == upload.upload_id]
        )
        assert (published_upload.names, list(published_upload.frame.index)) == (
            upload.names,
            list(upload_rows.index[upload_rows.kept]),
        )
