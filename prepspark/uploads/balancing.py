"""Class balancing for many uploads at once. Sampling hashes the seed and line number, so it ignores partitioning."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, size

from prepspark.functions.draws import DEFAULT_SEED
from prepspark.functions.rounding import ratio_sql
from prepspark.operators import ordering
from prepspark.operators.classes import IMBALANCE_THRESHOLD, SIZE_COL
from prepspark.operators.profile import MAX_TARGET_CLASSES
from prepspark.operators.quantiles import compute_group_quartiles
from prepspark.operators.sampling import REPEAT_COUNT, sample_with_replacement
from prepspark.operators.skew import COPY_NO, repeat_rows
from prepspark.operators.smote import (
    INTERPOLATION_FACTOR,
    NEIGHBOUR,
    generate_synthetic_points,
)
from prepspark.plans.rules import Rules
from prepspark.sources.outputs import publish_dataset
from prepspark.sources.scratch import materialize
from prepspark.uploads.advice import detect_targets, tasks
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
    IS_FEATURE,
    LAYOUT_COLUMNS,
    TARGET,
    StageResult,
    to_csv_lines,
    with_column_roles,
)
from prepspark.uploads.profile import IS_TARGET_CANDIDATE
from prepspark.uploads.steps import get_labelled_rows

CLASS_KEYS = ["upload_id", "label"]
_SKIP_REASON_SQL = f"""CASE
    WHEN is_regression OR NOT is_classification THEN 'The objective is no classification'
    WHEN target_no IS NULL THEN 'There is no target column'
    WHEN NOT {IS_TARGET_CANDIDATE} THEN 'The target does not have 2 to {MAX_TARGET_CLASSES} classes'
END"""


class UploadClasses:
    """Class counts and resampling for every classification upload.

    `uploads` provides `is_classification` and `is_regression`. `targets` provides each target's `column_no`,
    `column_name`, `is_numeric` and `distinct_count`.
    """

    def __init__(self, tables: UploadTables, uploads: DataFrame, targets: DataFrame):
        aliases = [
            "column_no AS target_no",
            "column_name AS target",
            "is_numeric AS has_numbers",
        ]
        target_info = targets.selectExpr("upload_id", *aliases, "distinct_count")
        eligibility = uploads.join(target_info, UPLOAD_KEYS, "left").selectExpr(
            *target_info.columns, f"{_SKIP_REASON_SQL} AS left_out"
        )
        self.tables = tables
        self.uploads = materialize(eligibility, "class-targets")
        eligible = self.uploads.filter("left_out IS NULL").select(
            "upload_id", "target_no", "has_numbers"
        )
        self.rows = materialize(
            get_labelled_rows(tables.narrowed(eligible), eligible), "labelled-rows"
        )

    @cached_property
    def sizes(self) -> DataFrame:
        """Each class's row count (`SIZE_COL`) with upload-level statistics. The lowest class value breaks size ties."""
        counts = (
            self.rows.filter("label IS NOT NULL")
            .groupBy(*CLASS_KEYS, "x", "word")
            .agg(count("*").alias(SIZE_COL))
        )
        aggregates = {
            "labelled_rows": f"sum({SIZE_COL})",
            "smallest": f"min({SIZE_COL})",
            "largest": f"max({SIZE_COL})",
            "minority": f"min_by(label, struct({SIZE_COL}, x, word))",
            "majority": f"min_by(label, struct(-{SIZE_COL}, x, word))",
        }
        upload_window = Window.partitionBy(*UPLOAD_KEYS)
        stats = counts.withColumns(
            {name: expr(sql).over(upload_window) for name, sql in aggregates.items()}
        )
        return materialize(
            stats.withColumn(
                "imbalance_ratio", expr(ratio_sql("largest", "smallest", 2))
            ),
            "classes",
        )

    def raising(self, rules: Rules) -> DataFrame:
        """Plan oversampling: class sizes with the rule-based `strategy`, if any, and the resulting `class_rows`."""
        strategy_sql = (
            f"IF(labelled_rows < {rules.smote_from_rows}, 'oversample', 'smote')"
        )
        should_oversample = f"strategy = 'oversample' AND label = minority OR strategy = 'smote' AND {SIZE_COL} > 1"
        return self._planned(
            strategy_sql, f"IF({should_oversample}, largest, {SIZE_COL})"
        )

    def cutting(self) -> DataFrame:
        """Plan undersampling: class sizes with `class_rows` after reducing the majority class to the minority size."""
        return self._planned(
            "'undersample'",
            f"IF(strategy IS NOT NULL AND label = majority, smallest, {SIZE_COL})",
        )

    def outcomes(self, plan: DataFrame) -> DataFrame:
        """Return each upload's target, `strategy` or `skip_reason`, `classes` before and after, and `warnings`."""
        warning_sql = f"IF(strategy = 'smote' AND {SIZE_COL} = 1, concat('Class ', label, ' has one row and gets no more'), NULL)"
        counts_sql = (
            f"struct(label, {SIZE_COL} AS rows_before, class_rows AS rows_after)"
        )
        summary = plan.groupBy("upload_id", "strategy", "imbalance_ratio").agg(
            expr(f"sort_array(collect_list({counts_sql})) AS classes"),
            expr(f"sort_array(collect_list({warning_sql})) AS warnings"),
        )
        reason_sql = "coalesce(left_out, IF(strategy IS NULL, 'The classes are balanced', NULL)) AS skip_reason"
        return self.uploads.join(summary, UPLOAD_KEYS, "left").selectExpr(
            *summary.columns, "target", reason_sql
        )

    def raised(self, plan: DataFrame, features: DataFrame, seed: int) -> DataFrame:
        """Apply an oversampling plan and return the labelled rows plus the added rows, whose `copy_no` starts at 1.

        `vector` holds the given feature columns, with missing values imputed by the median. Synthetic rows also record
        the `NEIGHBOUR` and `INTERPOLATION_FACTOR` used to build their vector. All rows keep their base row's `fields`.
        """
        rows = self.rows.filter("label IS NOT NULL").select(
            *ROW_KEYS, "target_no", "label", "fields"
        )
        cells = self.tables.cells(rows, features).withColumnRenamed("number_value", "x")
        medians = features.select(*COLUMN_KEYS).join(
            compute_group_quartiles(cells, COLUMN_KEYS, self.tables.spread),
            COLUMN_KEYS,
            "left",
        )
        value_sql = (
            f"coalesce({parse_number_sql(field_at_sql('f.column_no'))}, f.median, 0D)"
        )
        imputed = self.tables.attach(
            rows, collect_per_upload(medians, "features", "median"), "left"
        ).selectExpr(
            *rows.columns,
            "features.column_no AS places",
            f"coalesce(transform(features, f -> {value_sql}), array()) AS vector",
        )
        quotas = plan.selectExpr(
            *CLASS_KEYS, SIZE_COL, f"class_rows - {SIZE_COL} AS _draws"
        ).filter("_draws > 0")
        sampled = sample_with_replacement(
            self._with(rows, quotas, "left_semi"), CLASS_KEYS, "line_no", quotas, seed
        )
        with_plan = self._with(
            imputed, plan.select(*CLASS_KEYS, "strategy", "class_rows")
        )
        base_rows = materialize(
            with_plan.join(sampled.drop("label"), ROW_KEYS, "left"), "bases"
        )

        added = repeat_rows(
            base_rows.filter("strategy = 'oversample'"), REPEAT_COUNT, ROW_KEYS
        )
        smote_input = self._with(
            base_rows.filter("strategy = 'smote'"), quotas, "left_semi"
        )
        if not plan.filter("strategy = 'smote'").isEmpty():
            # Append a constant dimension so the neighbour search works without features. Distances are unaffected.
            point_exprs = [
                "struct(upload_id, label) AS label",
                "line_no AS id",
                "array_append(vector, 0D) AS vector",
            ]
            synthetic = generate_synthetic_points(
                smote_input.selectExpr(
                    *point_exprs,
                    REPEAT_COUNT,
                    f"struct(* EXCEPT (vector, {REPEAT_COUNT})) AS row",
                ),
                seed,
            )
            synthetic = synthetic.selectExpr(
                "row.*",
                COPY_NO,
                NEIGHBOUR,
                INTERPOLATION_FACTOR,
                "slice(vector, 1, size(vector) - 1) AS vector",
            )
            added = added.unionByName(synthetic, allowMissingColumns=True)
        originals = base_rows.drop(REPEAT_COUNT).selectExpr(
            "*",
            f"bigint(NULL) AS {NEIGHBOUR}",
            f"double(NULL) AS {INTERPOLATION_FACTOR}",
        )
        combined = originals.unionByName(added, allowMissingColumns=True)
        return combined.withColumn("copy_no", coalesce(col(COPY_NO) + 1, lit(0)))

    def marked(self, plan: DataFrame, seed: int) -> DataFrame:
        """Return all rows with a `kept` flag. Each undersampled class keeps a uniform sample of `class_rows` rows."""
        quotas = plan.filter(f"class_rows < {SIZE_COL}").select(
            *CLASS_KEYS, "class_rows"
        )
        keys = self._with(self.rows.select(*ROW_KEYS, "label"), quotas)
        with_ranges = ordering.assign_random_ranges(keys, "line_no", seed, "sample")
        offsets = ordering.compute_range_offsets(with_ranges, CLASS_KEYS)
        ranked = ordering.with_positions_from_offsets(
            with_ranges, offsets, CLASS_KEYS, [ordering.RANDOM_KEY, "line_no"]
        )
        keep_flags = ranked.selectExpr(
            *ROW_KEYS, f"{ordering.POSITION} < class_rows AS kept"
        )
        return self.rows.join(keep_flags, ROW_KEYS, "left").fillna({"kept": True})

    def _planned(self, strategy_sql: str, class_rows_sql: str) -> DataFrame:
        effective_strategy_sql = f"IF(imbalance_ratio > {IMBALANCE_THRESHOLD}, {strategy_sql}, NULL) AS strategy"
        return self.sizes.selectExpr(
            "*", effective_strategy_sql, f"{class_rows_sql} AS class_rows"
        )

    def _with(
        self, rows: DataFrame, per_class: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return self.tables.spread.join(rows, per_class, CLASS_KEYS, how, salt="line_no")


def balance_stage(
    tables: UploadTables,
    figures: DataFrame,
    pending_uploads: DataFrame,
    rules: Rules,
    seed: int,
) -> StageResult:
    """Randomly oversample small imbalanced uploads and apply SMOTE to large ones. Original rows are unchanged."""
    classes = UploadClasses(
        tables, pending_uploads, figures.filter(col("role") == TARGET)
    )
    plan = classes.raising(rules)
    outcomes = classes.outcomes(plan)
    imbalanced = plan.filter("strategy IS NOT NULL AND label = minority")
    features = figures.filter(IS_FEATURE).join(
        imbalanced.filter("strategy = 'smote'"), UPLOAD_KEYS, "left_semi"
    )
    feature_sql = "get(vector, int(array_position(places, place + 1)) - 1)"
    fields_sql = (
        f"transform(fields, (f, place) -> coalesce(string({feature_sql}), f)) AS fields"
    )
    added = (
        classes.raised(plan, features, seed)
        .filter("copy_no > 0")
        .selectExpr(*COPY_KEYS, fields_sql)
    )
    rows = tables.among(tables.rows, imbalanced).unionByName(added)
    return StageResult(
        outcomes,
        rows,
        figures.join(imbalanced, UPLOAD_KEYS, "left_semi").select(LAYOUT_COLUMNS),
    )


def balance_uploads(
    uploads: DataFrame,
    datasets: Datasets,
    job_dir: str | None,
    rules: Rules = Rules(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish the balanced numeric features and target of every classification upload, along with `reports`.

    Unlabelled rows are dropped and missing features are imputed with the median. Returns every row with its lineage.
    """
    classes = _build_upload_classes(uploads, datasets)
    plan = classes.raising(rules)
    targets = classes.uploads.filter("left_out IS NULL")
    features = with_column_roles(datasets, targets).filter(IS_FEATURE)
    rows = materialize(
        classes.raised(plan, features, seed).drop("fields", "places"), "balanced"
    )
    names_sql = (
        "array_append(coalesce(features.column_name, array()), target) AS column_names"
    )
    headers = targets.join(
        collect_per_upload(features, "features", "column_name"), UPLOAD_KEYS, "left"
    ).selectExpr("upload_id", names_sql)
    output_rows = rows.selectExpr(
        *COPY_KEYS, "array_append(CAST(vector AS ARRAY<STRING>), label) AS fields"
    )
    _publish(output_rows, headers, classes.outcomes(plan), datasets, job_dir)
    lineage_exprs = [
        "line_no AS base_line",
        f"{NEIGHBOUR} AS neighbour_line",
        f"{INTERPOLATION_FACTOR} AS gap",
        "vector AS features",
    ]
    return rows.selectExpr(
        "upload_id", "target_no", "copy_no > 0 AS added", "class_rows", *lineage_exprs
    )


def undersample_uploads(
    uploads: DataFrame,
    datasets: Datasets,
    job_dir: str | None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish classification uploads and `reports`, reducing the majority class to the minority size if imbalanced.

    Returns every row with a `kept` flag and its class's kept count, `class_rows`. Unlabelled rows are kept as one group.
    """
    classes = _build_upload_classes(uploads, datasets)
    plan = classes.cutting()
    # The empty string is a safe sentinel: empty fields are read as missing, so no real label is empty.
    rows = materialize(classes.marked(plan, seed).fillna({"label": ""}), "undersampled")
    headers = datasets.headers.join(
        classes.uploads.filter("left_out IS NULL"), UPLOAD_KEYS, "left_semi"
    )
    _publish(
        rows.filter("kept").withColumn("copy_no", lit(0)),
        headers,
        classes.outcomes(plan),
        datasets,
        job_dir,
    )
    counts = rows.groupBy(*CLASS_KEYS).agg(count_if("kept").alias("class_rows"))
    return datasets.spread.join(rows, counts, CLASS_KEYS, salt="line_no").select(
        *ROW_KEYS, "target_no", "kept", "class_rows"
    )


def _build_upload_classes(uploads: DataFrame, datasets: Datasets) -> UploadClasses:
    return UploadClasses(datasets, tasks(uploads), detect_targets(uploads, datasets))


def _publish(
    rows: DataFrame,
    headers: DataFrame,
    outcomes: DataFrame,
    datasets: Datasets,
    job_dir: str | None,
) -> None:
    before = datasets.columns.groupBy(*UPLOAD_KEYS).agg(
        F.max("row_count").alias("rows_before"), count("*").alias("columns_before")
    )
    after = rows.groupBy(*UPLOAD_KEYS).agg(
        count("*").alias("rows_after"), F.max(size("fields")).alias("columns_after")
    )
    reports = outcomes.join(before, UPLOAD_KEYS, "left").join(
        after, UPLOAD_KEYS, "left"
    )
    publish_dataset(to_csv_lines(rows, headers), job_dir, reports=reports)
