"""Per-upload run reports: stage outcomes, quality scores and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, first, last, row_number, when

from prepspark.functions.rounding import ratio_sql
from prepspark.operators.charts import NUM_BARS, STAGE_CHART_COLUMNS
from prepspark.plans.runner import CHARTED_STAGES, COMPLETED, SKIPPED
from prepspark.sources.scratch import materialize
from prepspark.uploads.datasets import COLUMN_KEYS, UPLOAD_KEYS
from prepspark.uploads.layouts import DERIVED, TARGET
from prepspark.uploads.profile import (
    with_bin_ranges,
    compute_histograms,
    explode_bars,
    compute_quality_scores,
)
from prepspark.uploads.run import TRANSFORM_STAGES, UploadRun, union_tables

_PASS_KEYS = ["upload_id", "turn"]
_SHAPE_METRICS = ("rows", "columns", "missing")


def compute_pass_metrics(run: UploadRun) -> DataFrame:
    """Compute and materialize each upload's shape and `quality` from its data after every pass.

    Class balance is scored on the target if it has classes, otherwise on the first original column that is a
    target candidate. Derived columns are excluded from outlier counts, since rare flags and codes are not outliers.
    """
    outlier_count = when(col("role") != DERIVED, col("outlier_count"))
    column_stats = run.by_turn(run.figures).withColumn("outlier_count", outlier_count)
    scaled_uploads = (
        union_tables(run.outcomes)
        .filter("stage = 'transformation' AND skip_reason IS NULL")
        .join(run.plans, UPLOAD_KEYS)
    )
    scaling_passes = scaled_uploads.selectExpr(
        "upload_id", f"array_position({TRANSFORM_STAGES}, stage) AS scaled_in"
    )
    label_order_sql = f"IF(origin IS NULL, NULL, struct(role <> '{TARGET}', origin))"
    scores = compute_quality_scores(
        column_stats.join(scaling_passes, UPLOAD_KEYS, "left"),
        _PASS_KEYS,
        label_order_sql,
        "(turn >= scaled_in) IS TRUE",
    )
    quality = scores.selectExpr(
        *_PASS_KEYS, "struct(* EXCEPT (upload_id, turn)) AS quality"
    )
    shapes = column_stats.groupBy(*_PASS_KEYS).agg(
        F.max("row_count").alias("rows"),
        count("*").alias("columns"),
        F.sum("missing_count").alias("missing"),
    )
    passes = run.plans.selectExpr(
        "upload_id", f"explode(sequence(0, size({TRANSFORM_STAGES}))) AS turn"
    )
    metrics = passes.join(shapes, _PASS_KEYS, "left").join(quality, _PASS_KEYS, "left")
    # Forward-fill the row count for uploads with no columns left, which have no column statistics.
    # The count cannot have changed, because a step that drops rows keeps its column.
    row_count = last("rows", ignorenulls=True).over(
        Window.partitionBy(*UPLOAD_KEYS).orderBy("turn")
    )
    return materialize(
        metrics.withColumn("rows", row_count).fillna(0, list(_SHAPE_METRICS)), "turns"
    )


def join_before_after_metrics(
    pass_ranges: DataFrame, pass_metrics: DataFrame
) -> DataFrame:
    """Replace the `turn_before` and `turn_after` columns with the metrics of those passes."""
    for phase in ("before", "after"):
        phase_metrics = pass_metrics.withColumnsRenamed(
            {name: f"{name}_{phase}" for name in ("turn", *_SHAPE_METRICS, "quality")}
        )
        pass_ranges = pass_ranges.join(
            phase_metrics, ["upload_id", f"turn_{phase}"], "left"
        ).drop(f"turn_{phase}")
    return pass_ranges


def build_stage_reports(run: UploadRun, pass_metrics: DataFrame) -> DataFrame:
    """Return one row per upload and requested stage, with its status and the shape and quality before and after it."""
    stages = _map_stages_to_passes(run).join(
        union_tables(run.outcomes), ["upload_id", "stage"], "left"
    )
    status = expr(f"IF(skip_reason IS NULL, '{COMPLETED}', '{SKIPPED}')")
    return join_before_after_metrics(stages.withColumn("status", status), pass_metrics)


def build_stage_charts(run: UploadRun, actions: DataFrame) -> DataFrame:
    """Build before-and-after bar charts for the first columns changed by each outlier, encoding and scaling stage.

    Numeric columns get histogram bins with a `left_edge`. Text columns get their most frequent values as `category`.
    """
    changes = actions.filter("verdict = 'ok' AND strategy NOT IN ('keep', 'drop')")
    rank = row_number().over(
        Window.partitionBy("upload_id", "stage").orderBy("column_no")
    )
    ranked_changes = changes.filter(col("stage").isin(*CHARTED_STAGES)).withColumn(
        "place", rank
    )
    selected_changes = ranked_changes.filter(f"place <= {STAGE_CHART_COLUMNS}").join(
        _map_stages_to_passes(run), ["upload_id", "stage"]
    )
    phases_sql = "stack(2, 'before', turn_before, 'after', turn_after) AS (phase, turn)"
    column_phases = selected_changes.selectExpr(
        "upload_id", "stage", "origin", phases_sql
    )
    column_stats = column_phases.join(run.by_turn(run.figures), [*_PASS_KEYS, "origin"])
    chart_keys = ["upload_id", "stage", "phase", "origin", "column_name"]
    bar_exprs = ["start", "span", "bar_counts AS counts", "bar_texts"]
    charts = materialize(
        with_bin_ranges(column_stats).selectExpr(
            *chart_keys, "turn", "column_no", *bar_exprs
        ),
        "charted",
    )
    labelled_bars = explode_bars(charts, [*chart_keys, "bar_texts"]).withColumn(
        "category", expr("get(bar_texts, bin_no - 1)")
    )
    bars = labelled_bars.drop("bar_texts")
    if run.tables[0].large is None:
        return bars
    return bars.unionByName(
        _build_large_upload_charts(
            run, charts.filter("counts IS NULL").drop("counts", "bar_texts"), chart_keys
        )
    )


def _build_large_upload_charts(
    run: UploadRun, charts: DataFrame, chart_keys: list[str]
) -> DataFrame:
    value_counts = run.by_turn(tables.large.value_counts for tables in run.tables)
    values = (
        run.tables[0]
        .spread.join(value_counts, charts, [*COLUMN_KEYS, "turn"])
        .withColumnRenamed("number_value", "x")
    )
    frequency_window = Window.partitionBy(*chart_keys).orderBy(
        desc("value_count"), "text_value"
    )
    ranked = values.filter("text_value IS NOT NULL").withColumn(
        "bin_no", row_number().over(frequency_window)
    )
    top_categories = ranked.filter(f"bin_no <= {NUM_BARS}").withColumn(
        "peak", first("value_count").over(frequency_window)
    )
    height_sql = f"double({ratio_sql('value_count', 'peak', 4)}) AS height"
    bars = top_categories.selectExpr(
        *chart_keys, "bin_no", "text_value AS category", "value_count", height_sql
    )
    return compute_histograms(
        values.filter("x IS NOT NULL"), chart_keys, "value_count"
    ).unionByName(bars, allowMissingColumns=True)


def _map_stages_to_passes(run: UploadRun) -> DataFrame:
    def count_passes_sql(stage_count_sql: str) -> str:
        return f"size(array_remove(slice(stages, 1, {stage_count_sql}), 'profiling'))"

    return run.plans.selectExpr(
        "upload_id", "stages", "posexplode(stages) AS (earlier, stage)"
    ).selectExpr(
        "upload_id",
        "earlier + 1 AS stage_no",
        "stage",
        f"{count_passes_sql('earlier')} AS turn_before",
        f"{count_passes_sql('earlier + 1')} AS turn_after",
    )
