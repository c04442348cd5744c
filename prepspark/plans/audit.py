"""Row-count audit metrics for every step and stage of a run, computed in a single scan."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from prepspark.functions.families import all_not_null, numeric_columns, text_columns
from prepspark.functions.sql import array, count_true, quoted
from prepspark.operators.encoding import Lookup
from prepspark.operators.pca import PcaProjection
from prepspark.operators.steps import FittedStage, Step, first_failed_filter_sql
from prepspark.session import run_concurrently, with_codegen_barrier

_IS_RETAINED = "_alive"
# The generated code grows with every column and with every step.
_MAX_FUSED_COLUMNS = _MAX_FUSED_STEPS = 12
_MAX_OBSERVED_STEPS = 32


@dataclass(frozen=True)
class TableShape:
    row_count: int
    column_count: int
    numeric_count: int
    text_count: int
    missing_cells: int


@dataclass(frozen=True)
class StageCounts:
    """The table's shape before and after a stage, and the number of rows affected by each of its steps."""

    before: TableShape
    after: TableShape
    affected: Sequence[int]


@dataclass(frozen=True)
class _PlaceholderStep(Step):
    """Reproduces the columns and nulls of a lookup join or PCA projection on its training data, using dummy values."""

    step: Step

    def outputs(self) -> Mapping[str, str]:
        return dict.fromkeys(
            self.step.outputs(), f"IF({all_not_null(self.step.inputs())}, 1D, NULL)"
        )

    def removes(self) -> Sequence[str]:
        return self.step.removes()


def _with_placeholder_steps(stage: FittedStage) -> FittedStage:
    steps = (
        (
            _PlaceholderStep(s.column, s.strategy, s)
            if isinstance(s, (Lookup, PcaProjection))
            else s
        )
        for s in stage.steps
    )
    return FittedStage(stage.name, tuple(steps))


def audit_stages(
    df: DataFrame,
    stages: Sequence[FittedStage],
    sink: Callable[[DataFrame], None] | None = None,
) -> tuple[TableShape, list[StageCounts]]:
    """Return the shape of the table that the stages were fitted on, and the counts for each stage in order.

    Dropped rows are flagged instead of removed, so each row accumulates its contribution to every metric
    across the stages and a single aggregation sums them. If a `sink` writes the prepared rows, the metrics are
    observed during the write, which saves a scan. For wide tables, a separate aggregation is faster.
    """
    metric_array_sizes: dict[str, int] = {}
    step_count = sum(len(stage.steps) for stage in stages)
    use_observation = sink is not None and step_count <= _MAX_OBSERVED_STEPS

    def drop_audit_columns(audit_df: DataFrame) -> DataFrame:
        return audit_df.drop(_IS_RETAINED, *metric_array_sizes)

    def add_metrics(audit_df: DataFrame, metric_exprs: Iterable[str]) -> DataFrame:
        name = f"_tally{len(metric_array_sizes)}"
        exprs = list(metric_exprs)
        metric_array_sizes[name] = len(exprs)
        metrics_df = audit_df.withColumn(name, expr(array(exprs)))
        return (
            with_codegen_barrier(metrics_df)
            if len(df.columns) > _MAX_FUSED_COLUMNS or step_count > _MAX_FUSED_STEPS
            else metrics_df
        )

    def add_shape_metrics(audit_df: DataFrame) -> DataFrame:
        null_count_sql = count_true(
            f"{quoted(field.name)} IS NULL"
            for field in drop_audit_columns(audit_df).schema
            if field.nullable
        )
        return add_metrics(
            audit_df,
            [f"int({_IS_RETAINED})", f"IF({_IS_RETAINED}, {null_count_sql}, 0)"],
        )

    def add_step_metrics(audit_df: DataFrame, steps: Sequence[Step]) -> DataFrame:
        first_failed_index = expr(
            f"IF({_IS_RETAINED}, {first_failed_filter_sql([step.keeps() for step in steps])}, -1)"
        )
        metric_exprs = (
            f"IF(_reached >= {index} AND ({step.touches()}), 1, 0)"
            for index, step in enumerate(steps)
        )
        metrics_df = add_metrics(
            audit_df.withColumn("_reached", first_failed_index), metric_exprs
        )
        return metrics_df.withColumn(
            _IS_RETAINED, expr(f"_reached = {len(steps)}")
        ).drop("_reached")

    audit_df = add_shape_metrics(df.withColumn(_IS_RETAINED, lit(True)))
    stage_outputs = []
    for index, stage in enumerate(stages):
        if stage.steps:
            # Only the outlier stage's counts depend on actual values. Other stages' counts depend only on nulls.
            needs_values = use_observation or any(
                s.name == "outlier" for s in stages[index:]
            )
            rewrite = (
                stage if needs_values else _with_placeholder_steps(stage)
            ).rewrite
            audit_df = add_shape_metrics(
                rewrite(add_step_metrics(audit_df, stage.steps))
            )
        stage_outputs.append(drop_audit_columns(audit_df))

    if use_observation:
        observation = Observation()
        metric_columns = (
            col(name)[i]
            for name, size in metric_array_sizes.items()
            for i in range(size)
        )
        sink(
            drop_audit_columns(
                audit_df.observe(
                    observation, F.array(*map(F.sum, metric_columns)).alias("sums")
                ).filter(_IS_RETAINED)
            )
        )
        sums = dict(enumerate(observation.get["sums"]))
    else:
        exploded_df = audit_df.selectExpr(
            f"posexplode(concat({', '.join(metric_array_sizes)})) AS (place, share)"
        ).filter("share > 0")
        prepared_df = (
            reduce(lambda acc, stage: stage.apply(acc), stages, df) if sink else None
        )
        sums_df = exploded_df.groupBy("place").agg(F.sum("share"))
        sums = dict(
            run_concurrently(
                df.sparkSession, sums_df.collect, lambda: sink and sink(prepared_df)
            )[0]
        )
    totals = (sums.get(index) or 0 for index in count())

    def read_next_shape(table_df: DataFrame) -> TableShape:
        row_count, null_count = next(totals), next(totals)
        return TableShape(
            row_count,
            len(table_df.columns),
            len(numeric_columns(table_df)),
            len(text_columns(table_df)),
            null_count,
        )

    input_shape = shape = read_next_shape(df)
    stage_counts = []
    for stage, output_df in zip(stages, stage_outputs):
        affected = [next(totals) for _ in stage.steps]
        stage_counts.append(
            StageCounts(
                shape, read_next_shape(output_df) if stage.steps else shape, affected
            )
        )
        shape = stage_counts[-1].after
    return input_shape, stage_counts
