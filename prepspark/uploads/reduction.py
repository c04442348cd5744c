"""PCA and feature selection, fitted separately for every upload."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number

from prepspark.operators.kernels import group_batches_by_key, principal_axes, to_matrix
from prepspark.operators.pca import DEFAULT_VARIANCE_SHARE
from prepspark.operators.selection import (
    MIN_SELECTED_FEATURES,
    anova_scores,
    regression_scores,
)
from prepspark.plans.rules import Rules
from prepspark.sources.outputs import publish_dataset
from prepspark.sources.scratch import materialize
from prepspark.uploads.advice import detect_targets
from prepspark.uploads.datasets import (
    COLUMN_KEYS,
    ROW_KEYS,
    UPLOAD_KEYS,
    Datasets,
    UploadTables,
    field_at_sql,
    collect_per_upload,
    parse_number_sql,
)
from prepspark.uploads.layouts import (
    COPY_KEYS,
    DERIVED,
    IS_FEATURE,
    TARGET,
    StageResult,
    to_csv_lines,
    reorder_columns,
    with_column_roles,
)
from prepspark.uploads.steps import get_labelled_rows

# Missing values are imputed with the feature mean, which is 0 after centring.
_CENTRED_FEATURES = f"transform(features, f -> coalesce({parse_number_sql(field_at_sql('f.column_no'))} - f.mean_value, 0D))"
_PCA_FIT_SCHEMA = "upload_id BIGINT, loadings ARRAY<ARRAY<DOUBLE>>, variance_explained DOUBLE, correlated_pairs BIGINT"


def fit_components(
    tables: UploadTables, features: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Fit PCA for each non-empty upload, keeping the fewest components that explain 95% of the variance.

    Returns `features`, `loadings`, `variance_explained` (null if all features are constant) and `correlated_pairs`
    (the number of strongly correlated feature pairs). Tasks compute partial scatter matrices that Spark then sums,
    so a large upload never has to fit in a single task.
    """
    variance_threshold = DEFAULT_VARIANCE_SHARE
    correlation_threshold = rules.strong_correlation

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for upload_batches in group_batches_by_key(batches, "upload_id"):
            scatter = 0
            for batch in upload_batches:
                matrix = to_matrix(batch["centred"])
                scatter += (matrix.T @ matrix).ravel()
            upload_ids = pa.repeat(batch["upload_id"][0], len(scatter))
            yield pa.record_batch(
                [upload_ids, np.arange(len(scatter)), scatter],
                ["upload_id", "cell", "total"],
            )

    def decompose_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            models = []
            for flat_scatter in batch["scatter"]:
                scatter = flat_scatter.values.to_numpy().reshape(
                    round(len(flat_scatter) ** 0.5), -1
                )
                scatter = (
                    scatter if np.isfinite(scatter).all() else np.zeros_like(scatter)
                )
                variances, loadings = principal_axes(scatter, variance_threshold)
                norms = np.sqrt(scatter.diagonal())
                correlated_pairs = np.triu(
                    np.abs(scatter) > correlation_threshold * np.outer(norms, norms), 1
                ).sum()
                models.append(
                    (
                        loadings,
                        (
                            min(sum(variances) / np.trace(scatter), 1)
                            if loadings
                            else None
                        ),
                        correlated_pairs,
                    )
                )
            columns = map(
                pa.array,
                zip(*models),
                [pa.list_(pa.list_(pa.float64())), pa.float64(), pa.int64()],
            )
            names = ["upload_id", "loadings", "variance_explained", "correlated_pairs"]
            yield pa.record_batch([batch["upload_id"], *columns], names)

    feature_means = collect_per_upload(features, "features", "mean_value")
    vectors = tables.attach(tables.rows, feature_means).selectExpr(
        "upload_id", f"{_CENTRED_FEATURES} AS centred"
    )
    partial_sums = vectors.sortWithinPartitions(*UPLOAD_KEYS).mapInArrow(
        compute_partial_scatter, "upload_id BIGINT, cell BIGINT, total DOUBLE"
    )
    entries_by_upload = (
        partial_sums.groupBy("upload_id", "cell")
        .agg(F.sum("total").alias("total"))
        .groupBy(*UPLOAD_KEYS)
    )
    scatter_matrices = entries_by_upload.agg(
        expr("sort_array(collect_list(struct(cell, total))).total AS scatter")
    )
    return scatter_matrices.mapInArrow(decompose_scatter, _PCA_FIT_SCHEMA).join(
        feature_means, UPLOAD_KEYS
    )


def with_components(rows: DataFrame) -> DataFrame:
    """Add each row's PCA projection as `components`. Rows must include their upload's `features` and `loadings`."""
    dot_product_sql = "aggregate(zip_with(axis, centred, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    components = expr(
        f"coalesce(transform(loadings, axis -> {dot_product_sql}), array())"
    )
    centred = rows.selectExpr("*", f"explode(array({_CENTRED_FEATURES})) AS centred")
    return centred.withColumn("components", components).drop(
        "centred", "features", "loadings"
    )


def project_uploads(
    uploads: DataFrame, datasets: Datasets, job_dir: str | None
) -> DataFrame:
    """Publish every upload's principal components and target along with `reports`, and return each row's `components`."""
    detected_targets = detect_targets(uploads, datasets).select(
        *COLUMN_KEYS, "column_name"
    )
    targets = materialize(
        detected_targets.toDF("upload_id", "target_no", "target"), "targets"
    )
    columns = with_column_roles(datasets, targets)
    shapes = columns.groupBy(*UPLOAD_KEYS).agg(
        F.max("row_count").alias("rows"), count("*").alias("columns_before")
    )
    fitted = targets.join(shapes, UPLOAD_KEYS).join(
        fit_components(datasets, columns.filter(IS_FEATURE)), UPLOAD_KEYS, "left"
    )
    models = materialize(
        fitted.withColumn("component_count", expr("coalesce(array_size(loadings), 0)")),
        "components",
    )

    output_cols = [*ROW_KEYS, "target_no", "components", "variance_explained"]
    rows = with_components(datasets.attach(datasets.rows, models))
    projected = materialize(
        rows.selectExpr(*output_cols, f"{field_at_sql('target_no')} AS label"),
        "projected",
    )
    fields_sql = "array_append(CAST(components AS ARRAY<STRING>), label) AS fields"
    component_names_sql = "transform(array_repeat('PC', component_count), (name, place) -> concat(name, place + 1))"
    headers = models.selectExpr(
        "upload_id", f"array_append({component_names_sql}, target) AS column_names"
    )
    reports = (
        uploads.select(*UPLOAD_KEYS)
        .join(models, UPLOAD_KEYS, "left")
        .selectExpr(
            "upload_id",
            "target",
            "component_count",
            "variance_explained",
            "rows AS rows_before",
            "rows AS rows_after",
            "columns_before",
            "component_count + 1 AS columns_after",
            """CASE
            WHEN target_no IS NULL THEN 'The file has no readable header'
            WHEN rows = 0 THEN 'The file has no rows'
            WHEN features IS NULL THEN 'There are no numeric features'
            WHEN component_count = 0 THEN 'No feature varies'
        END AS skip_reason""",
        )
    )
    csv_lines = to_csv_lines(
        projected.selectExpr(*ROW_KEYS, "0L AS copy_no", fields_sql), headers
    )
    publish_dataset(
        csv_lines,
        job_dir,
        reports=reports,
        components=models.select("upload_id", "features", "loadings"),
    )
    return projected.select(output_cols)


def reduce_dimensions(
    tables: UploadTables, figures: DataFrame, scheduled_uploads: DataFrame, rules: Rules
) -> StageResult:
    """Reduce wide uploads with PCA if many features are correlated, otherwise select the k best predictors of the target.

    Columns other than numeric features are preserved, and the target becomes the last column.
    """
    columns = figures.join(
        scheduled_uploads.select("upload_id", "is_regression"), UPLOAD_KEYS
    )
    upload_stats = columns.groupBy("upload_id", "is_regression").agg(
        expr("count(*) AS width"),
        expr(f"count_if({IS_FEATURE}) AS n"),
        expr(f"max(IF(role = '{TARGET}', column_no, NULL)) AS target_no"),
        expr(f"bool_or(role = '{TARGET}' AND is_numeric) AS has_numbers"),
    )
    upload_stats = materialize(upload_stats, "widths")
    features = figures.filter(IS_FEATURE)
    wide_uploads = upload_stats.filter(f"n + 1 >= {rules.pca_from_columns}")
    pca_features = features.join(wide_uploads, UPLOAD_KEYS, "left_semi")
    strategy_sql = f"IF(200 * correlated_pairs > {rules.pca_above_pairs_pct} * n * (n - 1), 'pca', 'select_k_best')"
    plans = upload_stats.join(
        fit_components(tables.narrowed(wide_uploads), pca_features, rules),
        UPLOAD_KEYS,
        "left",
    ).selectExpr(
        "*",
        f"greatest({MIN_SELECTED_FEATURES}, width DIV 2) AS k",
        f"{strategy_sql} AS strategy",
        f"""CASE
            WHEN width < {rules.reduce_from_columns} THEN concat('The table has only ', width, ' columns')
            WHEN strategy = 'pca' THEN NULL
            WHEN n <= k THEN concat('There are only ', n, ' numeric features')
            WHEN target_no IS NULL THEN 'An earlier step removed the target'
            WHEN is_regression AND NOT has_numbers THEN 'The target of the regression is not numeric'
        END AS skip_reason""",
    )
    plans = materialize(plans, "reductions")
    active_plans = plans.filter("skip_reason IS NULL")
    selection_plans, pca_plans = (
        active_plans.filter(col("strategy") == name)
        for name in ("select_k_best", "pca")
    )

    layout_exprs = [
        "upload_id",
        "column_no AS source_no",
        "column_name",
        "origin",
        "role",
    ]
    non_features = (
        figures.filter(f"NOT ({IS_FEATURE})")
        .join(active_plans, UPLOAD_KEYS, "left_semi")
        .selectExpr(*layout_exprs)
    )
    axes = pca_plans.selectExpr(
        "upload_id", "width", "posexplode(loadings) AS (place, axis)"
    )
    component_layout = axes.selectExpr(
        "upload_id",
        "int(width + place + 1)",
        "concat('PC', place + 1)",
        "NULL",
        f"'{DERIVED}'",
    )
    selected_features = _select_k_best_features(
        tables.narrowed(selection_plans), features, selection_plans
    )
    output_layout = (
        non_features.union(selected_features.selectExpr(*layout_exprs))
        .union(component_layout)
        .withColumn("code", lit(None).cast("long"))
    )
    models = active_plans.selectExpr(
        "upload_id", "features", "IF(strategy = 'pca', loadings, NULL) AS loadings"
    )

    def build_rows(upload_metadata: DataFrame) -> DataFrame:
        rows = tables.attach(
            tables.narrowed(active_plans).rows,
            models.join(upload_metadata, UPLOAD_KEYS, "left"),
        )
        return with_components(rows).withColumn(
            "fields", expr("concat(fields, CAST(components AS ARRAY<STRING>))")
        )

    return StageResult(
        plans,
        *reorder_columns(build_rows, output_layout, f"role = '{TARGET}'", "source_no"),
    )


def _select_k_best_features(
    tables: UploadTables, features: DataFrame, plans: DataFrame
) -> DataFrame:
    """Select each upload's top `k` features by F score, breaking ties in favour of the later column."""
    features = features.join(plans.select("upload_id", "k"), UPLOAD_KEYS)
    targets = plans.select("upload_id", "is_regression", "target_no", "has_numbers")
    rows = get_labelled_rows(
        tables, targets.join(collect_per_upload(features, "features"), UPLOAD_KEYS)
    )
    cells = rows.selectExpr(
        "upload_id",
        "fields",
        "is_regression",
        "label",
        "x AS amount",
        "inline(features)",
    )
    values = cells.selectExpr(
        *COLUMN_KEYS,
        "is_regression",
        "label",
        "amount",
        f"{parse_number_sql(field_at_sql('column_no'))} AS x",
    )
    values = materialize(values, "feature-values").filter(
        "x IS NOT NULL AND label IS NOT NULL"
    )
    scores = anova_scores(
        values.filter("NOT is_regression").withColumnRenamed("label", "y"), COLUMN_KEYS
    ).unionByName(
        regression_scores(
            values.filter("is_regression").withColumnRenamed("amount", "y"), COLUMN_KEYS
        )
    )
    rank = row_number().over(
        Window.partitionBy(*UPLOAD_KEYS).orderBy(desc("f_score"), desc("column_no"))
    )
    return (
        features.join(scores.drop("row_count"), COLUMN_KEYS, "left")
        .withColumn("place", rank)
        .filter("place <= k")
    )
