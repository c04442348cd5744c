"""Fit and apply one stage's steps for all uploads in one batch, using each upload's own strategies."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    lit,
    map_from_entries,
    struct,
)

from prepspark.functions import csv_text, formulas
from prepspark.functions.sql import text
from prepspark.operators.grouped import (
    FITTED_STATISTICS,
    group_mappings,
    group_statistics,
    scalers,
)
from prepspark.operators.imputation import DEFAULT_FILL_VALUE
from prepspark.operators.quantiles import (
    QUARTILE_PROBABILITIES,
    compute_group_quartiles,
)
from prepspark.operators.skew import KeySalting
from prepspark.session import run_concurrently
from prepspark.sources.scratch import materialize
from prepspark.uploads.datasets import (
    COLUMN_KEYS,
    UPLOAD_KEYS,
    UploadTables,
    field_at_sql,
    collect_per_upload,
    parse_number_sql,
)

_STEP_COLUMNS = ["step_id", "strategy", "has_numbers"]
BOUND_COLUMNS = ["lower_bound", "upper_bound"]
_IS_ENCODED = "strategy IN ('label', 'onehot', 'frequency')"
_NEEDS_STATS = "known IS NULL AND stage <> 'encoding'"
_NEEDS_MOMENTS = f"strategy IN {('mean', 'median', *scalers('x'))}"
_NEEDS_QUARTILES = "strategy IN ('median', 'robust_scaler')"
# Encoders within both limits (category count and total bytes) are inlined in their upload's steps.
_MAX_INLINE_CATEGORIES = 32
_MAX_INLINE_BYTES = 1024
# Fitted values taken from the column statistics. Only valid for a step whose input includes all rows of its column.
PRECOMPUTED_FIT = """struct(
    mean_value AS mean, deviation, minimum, maximum, q1, median, q3, top_number AS x, top_value AS word
)"""


def format_number_sql(number_sql: str) -> str:
    """Return SQL that formats a number as a string that round-trips exactly, with whole numbers as plain digits."""
    return f"IF({number_sql} % 1 = 0 AND abs({number_sql}) < 1e15D, string(bigint({number_sql})), string({number_sql}))"


# Canonical string form of a value from `with_parsed_value`, so equal values map to the same category.
CATEGORY = f"coalesce(word, {format_number_sql('x')})"


def with_parsed_value(cells: DataFrame, field_sql: str) -> DataFrame:
    """Parse a field into `x` if it is numeric and its column `has_numbers`, otherwise keep it as text in `word`."""
    return (
        cells.withColumn("word", expr(field_sql))
        .withColumn("x", expr(f"IF(has_numbers, {parse_number_sql('word')}, NULL)"))
        .withColumn("word", expr("IF(x IS NULL, word, NULL)"))
    )


def get_labelled_rows(tables: UploadTables, targets: DataFrame) -> DataFrame:
    """Return the rows of the uploads in `targets`, with the parsed target value and its `label`.

    `targets` must include `target_no` and `has_numbers`.
    """
    return with_parsed_value(
        tables.attach(tables.rows, targets), field_at_sql("target_no")
    ).withColumn("label", expr(CATEGORY))


class StagePass:
    """Fits and applies accepted steps on the uploads' current rows: one stage per upload, at most one step per column.

    Whether a step drops a row depends only on the stage's input. Each row is therefore tagged with the first step
    that drops it, and every statistic is computed over the rows that reach its step. This keeps the number of jobs
    independent of the length of the longest plan. A step that runs before any row is dropped may supply its
    `PRECOMPUTED_FIT` in the `known` column to avoid rescanning its cells.

    Attributes:
        steps: the steps with their fitted values.
        mappings: the category mappings of the encoded columns, if `stages` includes encoding.
    """

    def __init__(
        self,
        datasets: UploadTables,
        rows: DataFrame,
        steps: DataFrame,
        stages: Collection[str],
    ):
        self.datasets = datasets
        self._rows = rows
        self._key = rows.drop("fields").columns
        all_precomputed = (
            "known" in steps.columns and steps.filter(_NEEDS_STATS).isEmpty()
        )
        if "known" not in steps.columns:
            stats_ddl = ", ".join(
                f"{name}: DOUBLE" for name in (*FITTED_STATISTICS, "x")
            )
            steps = steps.withColumn(
                "known", lit(None).cast(f"STRUCT<{stats_ddl}, word: STRING>")
            )
        steps = self._with_bounds(steps, "outlier" in stages)
        step_inputs, self.mappings = run_concurrently(
            rows.sparkSession,
            lambda: None if all_precomputed else self._seen(steps.filter(_NEEDS_STATS)),
            lambda: self._fit_mappings(steps) if "encoding" in stages else None,
        )
        self.steps = materialize(
            self._with_encoders(self._fit(steps, step_inputs)), "fitted-steps"
        )

    def rows(
        self, how: str = "left", upload_metadata: DataFrame | None = None
    ) -> DataFrame:
        """Apply the steps and return the remaining rows, joined with `upload_metadata` if given.

        With `how="inner"`, only uploads that have steps are included. Columns to be dropped are still present,
        and one-hot columns hold category codes that have not been expanded yet.
        """
        plans = self._plans(self.steps, "fill", "encoder", *FITTED_STATISTICS)
        passthrough_cols = self._key
        if upload_metadata is not None:
            plans = plans.join(upload_metadata, UPLOAD_KEYS, "left")
            passthrough_cols = [
                *passthrough_cols,
                *upload_metadata.drop(*UPLOAD_KEYS).columns,
            ]
        rows = self._rows_for(self.steps) if how == "inner" else self._rows
        field_sql = csv_text.value("f")
        number_sql = format_number_sql(parse_number_sql("f"))
        position_sql = f"int(array_position(s.encoder.categories, IF(s.has_numbers, {number_sql}, f)))"
        transform_sql = f"""CASE
            WHEN s.strategy IS NULL THEN f
            WHEN {field_sql} IS NULL THEN coalesce(s.fill, f)
            WHEN s.strategy = 'constant' AND s.has_numbers THEN {number_sql}
            WHEN s.fill IS NOT NULL THEN f
            WHEN s.encoder IS NOT NULL THEN get(s.encoder.fields, {position_sql} - 1)
            ELSE coalesce(string({_transform_number_sql(parse_number_sql("f"), "s.")}), f)
        END"""
        fields_sql = f"coalesce(zip_with(fields, by_column, (f, s) -> {transform_sql}), fields) AS fields"
        tagged_rows = self._with_plans(
            rows if self.mappings is None else self._encoded(rows), plans, how
        )
        return tagged_rows.filter("dropped_at IS NULL").selectExpr(
            *passthrough_cols, fields_sql
        )

    def numbers(self) -> DataFrame:
        """Return the transformed value `x` of every remaining cell processed by an outlier or scaling step."""
        cells = self._step_cells(
            self._tagged(self.steps, *FITTED_STATISTICS).filter("dropped_at IS NULL")
        )
        return cells.selectExpr(
            *self._key,
            "column_no",
            "strategy",
            f"coalesce({_transform_number_sql('x')}, x) AS x",
        )

    def codes(self) -> DataFrame:
        """Return the category code or relative frequency `x` of every cell processed by an encoding step."""
        return self._codes(self.steps)

    def _codes(self, steps: DataFrame) -> DataFrame:
        join_keys = [*COLUMN_KEYS, "category"]
        cells = self._categories(steps)
        salting = KeySalting.from_counts(self.mappings, join_keys, "value_count")
        encoded_cells = salting.join(
            cells,
            self.mappings.select(*join_keys, "code", "share"),
            join_keys,
            "left",
            salt="line_no",
        )
        return encoded_cells.selectExpr(
            *self._key,
            "column_no",
            "strategy",
            "IF(strategy = 'frequency', share, code) AS x",
        )

    def _encoded(self, rows: DataFrame) -> DataFrame:
        """Apply the encoders that are too large to inline by joining their cells to the category mappings."""
        steps = self.steps.filter(f"{_IS_ENCODED} AND encoder IS NULL")
        uploads = steps.select(*UPLOAD_KEYS).distinct()
        rows_to_encode, passthrough_rows = (
            self.datasets.among(rows, uploads, how)
            for how in ("left_semi", "left_anti")
        )
        entries = collect_list(expr(f"struct(column_no - 1, {format_number_sql('x')})"))
        codes = (
            self._codes(steps)
            .groupBy(*self._key)
            .agg(map_from_entries(entries).alias("codes"))
        )
        fields_sql = "IF(codes IS NULL, fields, transform(fields, (f, place) -> coalesce(codes[place], f))) AS fields"
        return (
            rows_to_encode.join(codes, self._key, "left")
            .selectExpr(*self._key, fields_sql)
            .unionByName(passthrough_rows)
        )

    def _rows_for(self, steps: DataFrame) -> DataFrame:
        """Return the rows of the uploads in `steps`, or all rows if filtering would require a shuffle."""
        if not self.datasets.few_uploads:
            return self._rows
        return self.datasets.among(self._rows, steps.select(*UPLOAD_KEYS).distinct())

    def _tagged(self, steps: DataFrame, *extra_cols: str) -> DataFrame:
        """Tag each row with its upload's `steps` (also indexed in `by_column`) and the first step that drops it."""
        return self._with_plans(
            self._rows_for(steps), self._plans(steps, *extra_cols), "inner"
        )

    @staticmethod
    def _plans(steps: DataFrame, *extra_cols: str) -> DataFrame:
        column_step_sql = "get(steps, int(array_position(steps.column_no, number)) - 1)"
        return collect_per_upload(
            steps, "steps", *_STEP_COLUMNS, *BOUND_COLUMNS, *extra_cols
        ).selectExpr(
            "*",
            "filter(steps, s -> s.strategy = 'drop_rows') AS drops",
            f"transform(sequence(1, array_max(steps.column_no)), number -> {column_step_sql}) AS by_column",
        )

    def _with_plans(self, rows: DataFrame, plans: DataFrame, how: str) -> DataFrame:
        field_sql = field_at_sql("s.column_no")
        out_of_bounds_sql = f"s.lower_bound IS NOT NULL AND {parse_number_sql(field_sql)} NOT BETWEEN s.lower_bound AND s.upper_bound"
        dropped_at_sql = f"array_min(transform(drops, s -> IF({field_sql} IS NULL OR {out_of_bounds_sql}, s.step_id, NULL)))"
        return self.datasets.attach(rows, plans, how).withColumn(
            "dropped_at", expr(dropped_at_sql)
        )

    @staticmethod
    def _step_cells(rows: DataFrame) -> DataFrame:
        return with_parsed_value(
            rows.selectExpr("*", "inline(steps)"), field_at_sql("column_no")
        )

    def _with_bounds(self, steps: DataFrame, needs_bounds: bool) -> DataFrame:
        """Add outlier bounds to the steps, computing the quartiles unless `steps` already has `q1` and `q3`."""
        step_cols = [*COLUMN_KEYS, "stage", *_STEP_COLUMNS, "known"]
        is_bounded_sql = "stage = 'outlier' AND strategy IN ('winsorize', 'drop_rows')"
        if not needs_bounds:
            return steps.selectExpr(
                *step_cols, *(f"double(NULL) AS {name}" for name in BOUND_COLUMNS)
            )
        bound_exprs = [
            f"IF({is_bounded_sql}, {sql}, NULL) AS {name}"
            for name, sql in zip(BOUND_COLUMNS, formulas.bounds("q1", "q3"))
        ]
        if "q1" in steps.columns:
            return steps.selectExpr(*step_cols, *bound_exprs)
        bounded_steps = collect_per_upload(
            steps.filter(is_bounded_sql), "steps", *_STEP_COLUMNS
        )
        values = self._step_cells(
            self.datasets.attach(self._rows, bounded_steps)
        ).select(*COLUMN_KEYS, "x")
        quartiles = compute_group_quartiles(
            materialize(values, "bounded-values"), COLUMN_KEYS, self.datasets.spread
        )
        return materialize(
            steps.join(quartiles, COLUMN_KEYS, "left").selectExpr(
                *step_cols, *bound_exprs
            ),
            "bounds",
        )

    def _seen(self, steps: DataFrame) -> DataFrame:
        """Materialize the input values of each step that needs statistics, excluding rows dropped by earlier steps."""
        cells = self._step_cells(self._tagged(steps)).filter(
            "dropped_at IS NULL OR dropped_at > step_id"
        )
        step_inputs = cells.filter(f"{_NEEDS_MOMENTS} OR strategy = 'mode'")
        return materialize(
            step_inputs.select(*COLUMN_KEYS, "strategy", "x", "word"), "seen"
        )

    def _measured(self, steps: DataFrame, step_inputs: DataFrame) -> DataFrame:
        """Compute `known` from `step_inputs` for the steps that have no precomputed fit."""
        statistics = group_statistics(
            step_inputs.filter(_NEEDS_MOMENTS),
            COLUMN_KEYS,
            self.datasets.spread,
            _NEEDS_QUARTILES,
        )
        value_counts = (
            step_inputs.filter("strategy = 'mode'")
            .groupBy(*COLUMN_KEYS, "x", "word")
            .count()
        )
        counts_by_column = value_counts.filter(
            "x IS NOT NULL OR word IS NOT NULL"
        ).groupBy(*COLUMN_KEYS)
        steps_with_stats = steps.join(statistics, COLUMN_KEYS, "left").join(
            counts_by_column.agg(expr("min(struct(-count, x, word)) AS mode")),
            COLUMN_KEYS,
            "left",
        )
        fitted_values = coalesce(
            "known", struct(*FITTED_STATISTICS, "mode.x", "mode.word")
        )
        return steps_with_stats.withColumn("known", fitted_values).select(steps.columns)

    def _fit(self, steps: DataFrame, step_inputs: DataFrame | None) -> DataFrame:
        if step_inputs is not None:
            steps = self._measured(steps, step_inputs)
        stat_conditions = {
            name: _NEEDS_QUARTILES if name in QUARTILE_PROBABILITIES else _NEEDS_MOMENTS
            for name in FITTED_STATISTICS
        }
        fitted_steps = steps.withColumns(
            {
                name: expr(f"IF({sql}, known.{name}, NULL)")
                for name, sql in stat_conditions.items()
            }
        )
        fill_sql = f"""CASE strategy
            WHEN 'mean' THEN {format_number_sql("mean")}
            WHEN 'median' THEN {format_number_sql("median")}
            WHEN 'mode' THEN coalesce(known.word, {format_number_sql("known.x")})
            WHEN 'constant' THEN {text(DEFAULT_FILL_VALUE)}
        END"""
        return fitted_steps.withColumn("fill", expr(fill_sql)).drop("mode", "known")

    def _with_encoders(self, steps: DataFrame) -> DataFrame:
        """Add an inline `encoder` (`categories` and their encoded `fields`) to encoding steps with a small mapping."""
        if self.mappings is None:
            null_encoder = lit(None).cast(
                "STRUCT<categories: ARRAY<STRING>, fields: ARRAY<STRING>>"
            )
            return steps.withColumn("encoder", null_encoder)
        candidate_mappings = (
            self.mappings.filter(f"code <= {_MAX_INLINE_CATEGORIES}")
            .groupBy(*COLUMN_KEYS)
            .agg(
                expr("collect_list(struct(category, code, share)) AS entries"),
                expr("sum(octet_length(category)) AS bytes"),
            )
        )
        inline_mappings = candidate_mappings.filter(
            f"size(entries) <= {_MAX_INLINE_CATEGORIES} AND bytes <= {_MAX_INLINE_BYTES}"
        )
        field_sql = format_number_sql("IF(strategy = 'frequency', e.share, e.code)")
        encoder_sql = f"struct(entries.category AS categories, transform(entries, e -> {field_sql}) AS fields)"
        encoder = expr(f"IF(entries IS NULL, NULL, {encoder_sql})")
        return (
            steps.join(inline_mappings, COLUMN_KEYS, "left")
            .withColumn("encoder", encoder)
            .drop("entries", "bytes")
        )

    def _categories(self, steps: DataFrame) -> DataFrame:
        return self._step_cells(self._tagged(steps.filter(_IS_ENCODED))).withColumn(
            "category", expr(CATEGORY)
        )

    def _fit_mappings(self, steps: DataFrame) -> DataFrame:
        return group_mappings(
            self._categories(steps),
            COLUMN_KEYS,
            ["word", "x", "category"],
            self.datasets.spread,
        )


def _transform_number_sql(number_sql: str, prefix: str = "") -> str:
    """Return SQL that winsorizes or scales a number, or yields null for other steps. `prefix` qualifies the step's columns."""
    strategy_exprs = {
        "winsorize": formulas.clip(
            number_sql, f"{prefix}lower_bound", f"{prefix}upper_bound"
        ),
        **scalers(number_sql, prefix),
    }
    return f"CASE {prefix}strategy {' '.join(f'WHEN {text(name)} THEN {sql}' for name, sql in strategy_exprs.items())} END"
