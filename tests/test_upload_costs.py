"""Test that multi-upload optimizations reduce cost without changing results."""

from __future__ import annotations

import numpy as np
import pytest

from prepspark import Rules, settings
from prepspark.operators.skew import KeySalting
from prepspark.sources.scratch import materialize
from prepspark.sources.tables import create_empty_table, create_small_table
from prepspark.uploads.datasets import Datasets, UploadTables
from prepspark.uploads.prepare import prepare_uploads_by_rule
from prepspark.uploads.profile import compute_column_stats, profile_columns
from prepspark.uploads.run import UploadRun
from prepspark.uploads.steps import StagePass
from prepspark.uploads.treatment import treat_columns
from tests.support import assert_same_rows, count_shuffled_rows, run_with_stage_metrics


def create_lines_df(spark, *files: list[str]):
    rows = [
        (upload_id, *line)
        for upload_id, lines in enumerate(files)
        for line in enumerate(lines)
    ]
    return create_small_table(
        spark, rows, "upload_id LONG, line_no LONG, line_text STRING"
    )


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


@pytest.fixture
def configure(spark):
    overridden_keys = []

    def set_conf(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


def test_small_uploads_are_profiled_without_value_counts_table(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    wide_data = np.random.default_rng(1).exponential(size=(30, 40)).round(1)
    # Synthetic files with intentionally unusual value formats.
    lines_df = create_lines_df(
        spark,
        [
            "a,b,c,d,e",
            " +1. ,é,,1e999,5",
            "1,z,NA,1,5",
            "-0.0,Z,null,2,5",
            ".5e1,z",
            "0,é,,3,5",
        ],
        ["only,header"],
        ["one,text", "7,1d"],
        ["gaps", "NA"],
        ["level", *(str(1000 + step / 8) for step in (0, 1, 1, 2, 90))],
        [
            ",".join(f"c{i}" for i in range(40)),
            *(",".join(map(str, row)) for row in wide_data),
        ],
    )
    expected_df = profile_columns(Datasets(lines_df))
    monkeypatch.delattr(UploadTables, "value_counts")

    assert_same_rows(
        collect_rows(
            compute_column_stats(Datasets(lines_df)).select(expected_df.columns)
        ),
        collect_rows(expected_df),
    )


def test_large_and_small_upload_paths_produce_same_charts_and_profile(
    spark, configure, tmp_path
):
    lines_df = create_lines_df(
        spark,
        ["x,kind,same", *(f"{n * n % 37},k{n * n % 29},4" for n in range(60))],
        ["y", "1", "5"],
    )
    small_output = prepare_uploads_by_rule(lines_df, str(tmp_path / "small"))
    configure(settings.HOT_KEY_ROWS.key, 20)
    large_output = prepare_uploads_by_rule(lines_df, str(tmp_path / "large"))

    for name in ("charts", "profile"):
        assert not small_output.read_table(name).isEmpty()
        assert_same_rows(
            collect_rows(small_output.read_table(name)),
            collect_rows(large_output.read_table(name)),
        )


def preprocess_by_rule(spark, stage: str, *files: list[str]):
    """Apply one stage to the first file using the default rules and return the resulting rows."""
    datasets = Datasets(create_lines_df(spark, *files))
    stats_df = compute_column_stats(datasets).selectExpr(
        "*", "column_no AS origin", "'feature' AS role"
    )
    tables = UploadTables(
        datasets.rows.selectExpr("*", "0L AS copy_no"), stats_df, datasets.spread
    )
    tables.few_uploads = True
    scheduled_df = create_small_table(
        spark, [(0, stage)], "upload_id LONG, stage STRING"
    )
    steps_schema = "upload_id LONG, stage STRING, step_id LONG, origin INT, column_name STRING, strategy STRING"
    return treat_columns(
        tables,
        stats_df,
        scheduled_df,
        create_empty_table(spark, steps_schema),
        [stage],
        Rules(),
    ).rows


def test_stage_shuffles_only_scheduled_uploads_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = preprocess_by_rule(
        spark, "transformation", ["x", *["2", "4"] * 250], ["x", *["7"] * 1_000]
    )

    assert count_shuffled_rows(result_df) < 550
    assert (
        sorted(row.fields for row in result_df.collect())
        == [["-1.0"]] * 250 + [["1.0"]] * 250
    )


def test_small_encoders_are_applied_without_shuffling_cells(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = preprocess_by_rule(
        spark, "encoding", ["a,b", *["y,p", "n,q", "n,r", "n,r"] * 125]
    )

    assert count_shuffled_rows(result_df) < 550
    encoded = sorted(",".join(row.fields) for row in result_df.collect())
    assert encoded == ["0,0,0,1"] * 250 + ["0,0,1,0"] * 125 + ["1,1,0,0"] * 125


def test_applies_large_and_small_encoders_to_same_upload(spark):
    lines = [
        "many,long,few",
        *(f"v{n % 40},{'ab'[n % 2] * 600},{'yn'[n % 2]}" for n in range(80)),
    ]
    result_df = preprocess_by_rule(spark, "encoding", lines).orderBy("line_no")

    assert [row.fields for row in result_df.collect()] == [
        ["0.025", "0", "1"],
        ["0.025", "1", "0"],
    ] * 40


def test_rule_based_run_reuses_profile_stats_without_rescanning(
    spark, job_dir, monkeypatch
):
    row_count = 5_000
    lines_df = materialize(
        create_lines_df(
            spark, ["x,kind", *(f"{n % 7 or ''},k{n % 3}" for n in range(row_count))]
        ),
        "lines",
    )
    monkeypatch.delattr(StagePass, "_seen")

    version, stage_metrics = run_with_stage_metrics(
        spark, lambda: prepare_uploads_by_rule(lines_df, job_dir)
    )

    # Expected scans: four of the input lines, two per pass (profile and transform), and one to count categories.
    assert (
        row_count
        < sum(stage.inputRecords() for stage in stage_metrics)
        < 13 * row_count
    )
    assert version.read_table("dataset").count() == row_count + 1


def test_edge_case_uploads_preserve_row_counts_across_stages(spark, job_dir):
    # Synthetic edge cases: all columns dropped, no rows, no header, and null or duplicate lines.
    files = (
        ["gaps", "NA", "NA", "NA"],
        ["name", "a", "b"],
        ["only,header"],
        ["", "1"],
        ["x", "1", None, "", "3"],
    )
    lines_df = create_lines_df(spark, *files)
    lines_df = lines_df.union(
        create_small_table(
            spark, [(4, 1, "1"), (None, 0, "y"), (None, 1, "5")], lines_df.schema
        )
    )

    version = prepare_uploads_by_rule(lines_df, job_dir)

    stages_df = version.read_table("stages").orderBy("upload_id", "stage_no")
    shapes = collect_rows(
        stages_df.select("upload_id", "rows_before", "rows_after", "columns_after")
    )
    assert (
        shapes
        == [(0, 3, 3, 0)] * 3
        + [(1, 2, 2, 1)]
        + [(1, 2, 2, 0)] * 2
        + [(2, 0, 0, 2)] * 3
        + [(4, 3, 3, 1)] * 3
    )
    line_counts_df = version.read_table("dataset").groupBy("upload_id").count()
    assert dict(line_counts_df.collect()) == {0: 4, 1: 3, 2: 1, 4: 4}


@pytest.mark.parametrize("last_turns", [[2, 2], [1, 2], [0, 2], [0, 0], []])
def test_final_rows_are_read_only_from_last_pass_of_each_upload(spark, last_turns):
    plan_rows = [
        (upload_id, ["profiling", "imputation", "encoding"][: last_pass + 1])
        for upload_id, last_pass in enumerate(last_turns)
    ]
    plans_df = materialize(
        create_small_table(spark, plan_rows, "upload_id LONG, stages ARRAY<STRING>"),
        "plans",
    )
    pass_dfs, unloaded_rows = [], [(9, 0)]
    for pass_no in range(max(last_turns, default=0) + 1):
        rows = [
            (upload_id, pass_no)
            for upload_id, last_pass in enumerate(last_turns)
            if last_pass >= pass_no
        ] + unloaded_rows * (pass_no == 0)
        pass_dfs.append(
            materialize(
                create_small_table(spark, rows, "upload_id LONG, made_in INT"),
                f"turn{pass_no}",
            )
        )
    run = UploadRun(
        plans_df,
        [
            UploadTables(df, plans_df, KeySalting(("upload_id",), None))
            for df in pass_dfs
        ],
    )

    final_df = run.final(pass_dfs)

    assert sorted(collect_rows(final_df)) == list(enumerate(last_turns))
    assert {
        pass_no
        for pass_no in range(3)
        if any(f"/turn{pass_no}-" in path for path in final_df.inputFiles())
    } == set(last_turns)
