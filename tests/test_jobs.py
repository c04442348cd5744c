"""End-to-end tests for plans, published outputs, replay, resume and the CLI."""

from __future__ import annotations

import json
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from prepspark import (
    AUTO,
    InputError,
    Output,
    Plan,
    PlanError,
    Preparation,
    ResumableRun,
    Rules,
    prepare_csv,
    prepare_table,
    run_plan,
    scratch_space,
)
from prepspark.cli import main
from prepspark.errors import RunStopped
from prepspark.operators.classes import ClassBalance
from prepspark.plans.refit import publish_batches, rerun_with_refit
from prepspark.plans.rules import find_target
from prepspark.queries import reporting, runs
from prepspark.session import run_concurrently
from prepspark.sources.scratch import CHECKPOINT_SETTING, materialize
from prepspark.sources.tables import read_raw_table, create_small_table
from tests.support import assert_same_rows, load, values

MANUAL_STEPS = {
    "imputation": {
        "age": "median",
        "port": "mode",
        "survived": "drop_rows",
        "remarks": "drop_column",
    },
    "outlier": {"age": "drop_rows", "fare": "log_transform"},
    "encoding": {
        "port": "onehot",
        "sex": "label",
        "full_name": "label",
        "ticket": "frequency",
    },
    "transformation": {
        "age": "robust_scaler",
        "fare": "standard_scaler",
        "full_name": "minmax_scaler",
    },
}


@pytest.fixture
def passengers(spark, odd_dir):
    return read_raw_table(spark, odd_dir, "passengers")


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


@pytest.mark.parametrize(
    "stages",
    [
        {"tidy": AUTO},
        {"imputation": "median"},
        {"imputation": {"age": "Median"}},
        {"imputation": {"sex": "mean"}},
        {"imputation": {"age": "constant"}, "transformation": {"age": "minmax_scaler"}},
        {"dimensionality": {"strategy": "select_k_best", "keep": 0.5}},
        {"sampling": {"strategy": "smote", "k": 3}},
    ],
)
def test_invalid_plan_is_rejected_before_any_write(passengers, job_dir, stages):
    with pytest.raises(PlanError):
        prepare_table(passengers, Plan(stages), job_dir)
    assert not Path(job_dir).exists()


@pytest.mark.parametrize(
    ("objective", "columns", "target"),
    [
        ("Binary CLASSIFICATION", ["tier", "flag", "amount", "name"], "flag"),
        ("regression", ["tier", "flag", "amount", "name"], "amount"),
        ("classification", ["amount", "tier", "name"], "tier"),
        ("", ["amount", "name"], "name"),
    ],
)
def test_target_detection(spark, objective, columns, target):
    df = spark.range(30).selectExpr(
        "id % 3 AS tier", "id > 4 AS flag", "id AS amount", "string(id) AS name"
    )
    assert find_target(df.select(*columns), objective) == target


@pytest.mark.parametrize(
    ("sizes", "strategy"),
    [
        ((300, 450), "none"),
        ((99, 400), "oversample"),
        ((100, 400), "smote"),
        ((10**6, 10**7), "smote"),
    ],
)
def test_sampling_rule_selects_strategy_from_class_sizes(spark, sizes, strategy):
    labels_df = spark.range(sum(sizes)).selectExpr(f"id < {sizes[0]} AS label")
    assert Rules().sampling(ClassBalance.measure(labels_df, "label")) == strategy


@pytest.mark.parametrize(("width", "warnings"), [(10, 0), (30, 1)])
def test_outlier_rule_ignores_column_count_but_warns_on_high_row_loss(
    spark, width, warnings
):
    df = spark.range(100).selectExpr(
        *(f"double(IF(id = {i}, 999, id)) AS x{i}" for i in range(width))
    )
    run = run_plan(df, Plan({"outlier": AUTO}, objective="clustering"))
    assert [step.strategy for step in run.preparation.stage("outlier").steps] == [
        "drop_rows"
    ] * width
    assert len(run.warnings) == warnings


@pytest.mark.parametrize(
    "keys", [["id * 7 AS o_orderkey", "id % 9 AS o_custkey"], ["id * 7 AS serial"]]
)
def test_key_columns_are_not_scaled(spark, keys):
    df = spark.range(120).selectExpr(*keys, "id % 40 AS turkey", "id / 3 AS price")
    scaling = run_plan(
        df, Plan({"transformation": AUTO}, objective="clustering")
    ).preparation.stage("transformation")
    assert [step.strategy for step in scaling.steps] == ["keep"] * len(keys) + [
        "standard_scaler"
    ] * 2


def test_onehot_column_with_id_suffix_is_treated_as_feature(spark):
    df = spark.range(30).selectExpr(
        "id AS row_id", "IF(id % 3 = 0, 'ID', 'NY') AS port", "id % 2 AS label"
    )
    plan = Plan(
        {
            "encoding": {"port": "onehot"},
            "dimensionality": {"strategy": "select_k_best"},
        },
        target="label",
    )
    (selection,) = run_plan(df, plan).preparation.stage("dimensionality").steps
    assert selection.features == ["port_ID", "port_NY"]


@pytest.mark.parametrize(
    ("stages", "objective"),
    [(None, "clustering"), ({"sampling": AUTO}, "find segments")],
)
def test_non_classification_objective_skips_sampling(spark, stages, objective):
    df = spark.range(400).selectExpr("IF(id < 40, 'a', 'b') AS flag", "sin(id) AS x")
    run = run_plan(df, Plan(stages, objective))
    assert run.data.count() == 400
    assert all(
        report.skip_reason for report in run.reports if report.stage == "sampling"
    )


@pytest.mark.parametrize(
    ("order", "further_warnings"),
    [
        (
            [
                "imputation",
                "sampling",
                "outlier",
                "encoding",
                "transformation",
                "dimensionality",
            ],
            [],
        ),
        (
            ["encoding", "outlier", "transformation", "imputation"],
            ["imputation ignored 'port', which the table lacks"],
        ),
    ],
)
def test_reported_shapes_match_data_in_any_stage_order(
    passengers, order, further_warnings
):
    encoded_strategies = {"ticket": "drop_rows"} if order[0] == "encoding" else {}
    stage_configs = MANUAL_STEPS | {
        "outlier": {
            **MANUAL_STEPS["outlier"],
            **encoded_strategies,
            "absent": "winsorize",
        },
        "dimensionality": {"strategy": "pca", "keep": 2},
        "sampling": {"strategy": "undersample_all", "shuffle": True},
    }

    run = run_plan(
        passengers,
        Plan({stage: stage_configs[stage] for stage in order}, target="survived"),
    )

    for report in run.reports:
        pdf = report.outcome.after.df.toPandas()
        shape = report.counts.after
        assert (shape.row_count, shape.column_count, shape.missing_cells) == (
            *pdf.shape,
            pdf.isna().sum().sum(),
        )
        assert report.actions()[-1]["rows_after"] == len(pdf)
    assert run.warnings == [
        "outlier ignored 'absent', which the table lacks",
        *further_warnings,
    ]


def test_noop_stages_are_skipped(spark):
    df = spark.range(20).selectExpr("double(id) AS x", "id * 2 AS y")
    stages = {"imputation": {"x": "mean"}, "outlier": {"x": "winsorize"}}
    stages |= dict.fromkeys(["encoding", "dimensionality", "sampling"], AUTO)
    reports = run_plan(df, Plan(stages, "regression")).reports
    assert all(report.status == "skipped" and report.skip_reason for report in reports)


def test_saved_preparation_reproduces_run_output(spark, passengers, job_dir):
    plan = Plan(
        {**MANUAL_STEPS, "dimensionality": {"strategy": "pca", "keep": 3}},
        target="survived",
    )
    result = prepare_table(passengers, plan, job_dir)

    loaded = Preparation.load(spark, result.version.path("preparation"))

    assert_same_rows(loaded.transform(passengers).collect(), result.dataset.collect())
    assert (
        loaded.transform(passengers.drop("survived")).count() > result.dataset.count()
    )
    for incompatible_df in (
        passengers.drop("fare"),
        passengers.withColumn("age", lit("old")),
    ):
        with pytest.raises(InputError):
            loaded.transform(incompatible_df)


def test_rerun_replaces_output_only_on_success(spark, job_dir):
    plan = Plan({"transformation": {"id": "minmax_scaler"}})
    output = Output(spark, job_dir)
    for num_rows in (5, 3):
        prepare_table(spark.range(num_rows), plan, job_dir, with_report=False)
    with pytest.raises(ZeroDivisionError), output.publish() as version:
        version.write_table("dataset", spark.range(9))
        raise ZeroDivisionError
    assert values(output.current().read_table("dataset"), "id") == [0, 0.5, 1]


def test_unreadable_input_records_failure_and_writes_no_dataset(
    spark, tmp_path, job_dir
):
    result = prepare_csv(spark, str(tmp_path / "absent.csv"), "classification", job_dir)
    (status,) = result.version.read_records("status")
    assert status["status"] == "failed" and "absent.csv" in status["errors"][0]
    assert result.version.holds("report.md") and not result.version.holds("dataset")


def test_header_only_file_produces_empty_dataset(spark, tmp_path, job_dir):
    (tmp_path / "empty.csv").write_text("a,b\n")
    assert (
        prepare_csv(spark, str(tmp_path / "empty.csv"), "", job_dir)
        .or_raise()
        .dataset.count()
        == 0
    )


def test_auto_job_produces_balanced_numeric_dataset_without_nulls(
    spark, sample_dir, job_dir
):
    dataset = runs.prepare_csv_auto(spark, sample_dir, job_dir).toPandas()

    features = dataset.drop(columns="passenger_id")
    assert (
        features.notna().all().all()
        and features.select_dtypes("number").shape == features.shape
    )
    assert dataset.survived.value_counts().nunique() == 1
    version = Output(spark, job_dir).current()
    assert version.read_records("stages")[-1]["row_count"] == len(dataset)
    assert [list(row) for row in version.read_records("preview")] == [list(dataset)] * 8
    assert version.read_records("quality")[-1]["improvement"] > 0
    assert all(
        map(
            version.holds,
            ["preparation", "quarantine", "profile.json", "class_balance", "report.md"],
        )
    )
    assert {bar["phase"] for bar in version.read_records("charts")} == {
        "before",
        "after",
    }


def test_auto_job_handles_edge_case_files(spark, odd_dir):
    dataset = runs.prepare_csv_auto(spark, odd_dir).toPandas()
    assert len(dataset) and dataset.select_dtypes("number").shape == dataset.shape


def test_report_matches_written_output(spark, data_dir, job_dir):
    sections = {
        row.title: row.markdown
        for row in reporting.run_report_document(spark, data_dir, job_dir).collect()
    }

    version = Output(spark, job_dir).current()
    passengers = load(data_dir, "passengers")
    dataset = pd.read_parquet(version.path("dataset"))
    report_text = Path(version.path("report.md")).read_text()
    assert all(
        f"## {title}\n\n{body}\n" in report_text for title, body in sections.items()
    )
    assert (
        f"{len(dataset):,} rows and {dataset.shape[1]} columns"
        in sections["Final dataset"]
    )
    assert f"| age | double | {passengers.age.isna().sum()} |" in sections["Profile"]
    assert f"| 1 | {(passengers.survived == 1).sum()} |" in sections["Class balance"]


def test_stage_charts_count_every_value(spark, data_dir):
    passengers = load(data_dir, "passengers")
    q1, q3 = passengers.age.quantile([0.25, 0.75])
    inliers = passengers[
        passengers.age.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    ]

    bars = reporting.run_stage_charts(spark, data_dir).toPandas()

    totals = bars.groupby(["stage", "phase", "column_name"]).value_count.sum()
    assert len(totals) == 12
    for (stage, phase, name), total in totals.items():
        assert (
            total
            == (passengers if (stage, phase) == ("outlier", "before") else inliers)[
                name
            ].count()
        )
    port_bars = bars[(bars.column_name == "port") & (bars.phase == "before")]
    assert (
        dict(zip(port_bars.category, port_bars.value_count))
        == inliers.port.value_counts().to_dict()
    )


def test_resumed_run_matches_uninterrupted_run(spark, passengers, job_dir):
    plan = Plan({"profiling": AUTO, **MANUAL_STEPS})

    def stop_after_encoding_write(event):
        if (event.stage, event.kind) == ("encoding", "written"):
            raise RunStopped("stopped")

    with pytest.raises(RunStopped):
        ResumableRun(spark, job_dir, stop_after_encoding_write).run(passengers, plan)
    job = ResumableRun(spark, job_dir)
    stages = job.run(passengers, plan)

    expected = run_plan(passengers, plan).data.collect()
    assert [stage.attempt for stage in stages] == [1, 1, 1, 2, 2]
    assert_same_rows(stages[-1].data.collect(), expected)
    assert_same_rows(job.preparation(stages).transform(passengers).collect(), expected)
    event_kinds = [event.kind for event in job.events() if event.stage == "encoding"]
    assert event_kinds == ["start", "written", "error", "start", "written", "done"]
    mtimes_before_rerun = get_file_mtimes(job_dir)
    job.run(passengers, plan)
    assert get_file_mtimes(job_dir) == mtimes_before_rerun
    with pytest.raises(PlanError):
        job.run(passengers, Plan({"encoding": AUTO}))
    with pytest.raises(InputError):
        job.run(passengers.withColumn("fare", col("fare") + 1), plan)


def test_batch_rerun_replaces_only_that_batch(spark, job_dir):
    def create_batch_df(*rows):
        return create_small_table(spark, rows, "id INT, day INT, x DOUBLE")

    fitted = run_plan(
        create_batch_df((0, 0, 0.0), (0, 0, 100.0)),
        Plan({"transformation": {"x": "minmax_scaler"}}),
    ).preparation
    initial_df = create_batch_df((1, 1, 2.0), (2, 1, 4.0), (3, 2, 7.0), (4, 2, 8.0))
    publish_batches(rerun_with_refit(initial_df, fitted, "day"), "day", job_dir)
    current_df = publish_batches(
        rerun_with_refit(create_batch_df((5, 2, 9.0)), fitted, "day"), "day", job_dir
    )
    assert_same_rows(current_df.collect(), [(1, 1, 0.0), (2, 1, 1.0), (5, 2, 0.0)])


def test_latest_manifest_maps_each_batch_to_its_current_version(spark, job_dir):
    for rows in ([(1, 1), (2, 2), (3, None)], [(4, 2)], [(5, 2)], []):
        current_df = publish_batches(
            create_small_table(spark, rows, "id INT, day INT"), "day", job_dir
        )
    assert {tuple(row) for row in current_df.collect()} == {(1, 1), (3, None), (5, 2)}
    records = Output(spark, job_dir).current().read_records("batches")
    assert [record["version"].split("-")[0] for record in records] == [
        "v00000001",
        "v00000003",
        "v00000001",
    ]


def test_intermediate_tables_are_written_to_session_checkpoint_dir(spark):
    assert (
        spark.conf.get(CHECKPOINT_SETTING)
        in materialize(spark.range(1), "probe").inputFiles()[0]
    )


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    def write_scratch_file() -> Path:
        return Path(
            materialize(spark.range(1), "probe").inputFiles()[0].removeprefix("file:")
        )

    existing_file = write_scratch_file()
    with scratch_space(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(map(Path.exists, scoped_files))
    assert (
        existing_file.exists()
        and write_scratch_file().exists()
        and not any(map(Path.exists, scoped_files))
    )


def test_cli_prepare_and_replay(spark, tmp_path, job_dir, capsys):
    train_path = tmp_path / "train.csv"
    new_path = tmp_path / "new.csv"
    plan_path = tmp_path / "plan.json"
    train_path.write_text("id,x,code\n1,0,7\n2,10,b\n")
    new_path.write_text("code,id,x\n7,3,5\n7,4,\n")
    stages = {
        "imputation": {"x": "mean"},
        "encoding": {"code": "label"},
        "transformation": {"x": "minmax_scaler"},
    }
    plan_path.write_text(json.dumps({"stages": stages}))

    assert main(["prepare", str(train_path), job_dir, "--plan", str(plan_path)]) == 0
    assert main(["replay", str(new_path), f"{job_dir}-new", "--fitted", job_dir]) == 0

    output_dir = capsys.readouterr().out.splitlines()[-1]
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/dataset").collect(),
        [(0, 3, 0.5), (0, 4, 0.5)],
    )
    assert (
        main(["profile", str(tmp_path / "absent"), job_dir, "--format", "parquet"]) == 1
    )
