"""Run a plan's stages in order, fitting each on the previous stage's output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame

from prepspark.functions.families import nullify_non_finite
from prepspark.operators.charts import STAGE_CHART_COLUMNS, column_charts
from prepspark.operators.outliers import BoundedStep
from prepspark.operators.profile import TableProfile, profile_table
from prepspark.operators.statistics import TableStats
from prepspark.plans.audit import TableShape, StageCounts, audit_stages
from prepspark.plans.plan import Plan
from prepspark.plans.preparation import Preparation
from prepspark.plans.stages import (
    StageOutcome,
    prefetch_quartiles,
    run_stage,
    resolve_plan,
)
from prepspark.session import run_concurrently

COMPLETED = "completed"
SKIPPED = "skipped"
CHARTED_STAGES = ("outlier", "encoding", "transformation")


@dataclass(frozen=True)
class StageReport:
    stage_no: int
    outcome: StageOutcome
    counts: StageCounts

    @property
    def stage(self) -> str:
        return self.outcome.fitted.name

    @property
    def skip_reason(self) -> str | None:
        """The reason the stage was a no-op, if it was. User-specified steps are still fitted and saved."""
        steps = self.outcome.fitted.steps
        counts = self.counts
        if self.outcome.skip_reason:
            return self.outcome.skip_reason
        if (
            self.stage == "imputation"
            and counts.before == counts.after
            and not counts.before.missing_cells
        ):
            return "No column has gaps"
        if (
            self.stage == "outlier"
            and all(isinstance(step, BoundedStep) for step in steps)
            and not any(counts.affected)
        ):
            return "No value lies outside its bounds"
        return None

    @property
    def status(self) -> str:
        return SKIPPED if self.skip_reason else COMPLETED

    def record(self) -> dict[str, Any]:
        return {
            "stage_no": self.stage_no,
            "stage": self.stage,
            "status": self.status,
            "skip_reason": self.skip_reason,
            "rows_before": self.counts.before.row_count,
            "columns_before": self.counts.before.column_count,
            **asdict(self.counts.after),
        }

    def actions(self) -> list[dict[str, Any]]:
        """Return one record per step with its fitted parameters and its affected and remaining row counts."""
        row_count = (
            self.counts.after if self.outcome.resampled else self.counts.before
        ).row_count
        actions = []
        for step, affected_count in zip(
            self.outcome.fitted.steps, self.counts.affected
        ):
            row_count -= affected_count if step.keeps() else 0
            step_info = {
                "stage": self.stage,
                "column_name": step.column,
                "strategy": step.strategy,
            }
            actions.append(
                {
                    **step_info,
                    "figures": step.figures(),
                    "affected": affected_count,
                    "rows_after": row_count,
                }
            )
        return actions


@dataclass(frozen=True)
class Run:
    """The result of fitting a plan. The output data, profile and reports are computed lazily."""

    plan: Plan
    source: TableStats
    outcomes: Sequence[StageOutcome]
    _counts: list = field(default_factory=list, init=False, repr=False, compare=False)

    @property
    def data(self) -> DataFrame:
        return self.outcomes[-1].after.df if self.outcomes else self.source.df

    @property
    def preparation(self) -> Preparation:
        return Preparation(
            self.source.df.schema,
            tuple(outcome.fitted for outcome in self.outcomes),
            self.plan.target,
        )

    @property
    def warnings(self) -> list[str]:
        return [warning for outcome in self.outcomes for warning in outcome.warnings]

    @cached_property
    def profile(self) -> TableProfile | None:
        profiling_outcome = self.outcome("profiling")
        return profiling_outcome and profile_table(profiling_outcome.before)

    @property
    def reports(self) -> list[StageReport]:
        return [
            StageReport(stage_no, *outcome_and_counts)
            for stage_no, outcome_and_counts in enumerate(
                zip(self.outcomes, self._audit[1]), 1
            )
        ]

    @property
    def input_shape(self) -> TableShape:
        return self._audit[0]

    @property
    def final_shape(self) -> TableShape:
        return self.reports[-1].counts.after if self.outcomes else self.input_shape

    def outcome(self, stage: str) -> StageOutcome | None:
        return next(
            (outcome for outcome in self.outcomes if outcome.fitted.name == stage), None
        )

    def action_log(self) -> list[dict[str, Any]]:
        actions = (action for report in self.reports for action in report.actions())
        return [
            {"step_no": step_no, **action} for step_no, action in enumerate(actions, 1)
        ]

    def charts(self) -> list[dict[str, Any]]:
        """Return before/after bar chart data for the first columns changed by the outlier, encoding and scaling stages."""
        tasks = {}
        for outcome in filter(None, map(self.outcome, CHARTED_STAGES)):
            changed_columns = [
                step.column
                for step in outcome.fitted.steps
                if step.outputs() or step.keeps()
            ]
            for phase, stats in (("before", outcome.before), ("after", outcome.after)):
                tasks[outcome.fitted.name, phase] = partial(
                    column_charts, stats, changed_columns[:STAGE_CHART_COLUMNS]
                )
        return [
            {"stage": stage, "phase": phase, "column_name": name, **asdict(bar)}
            for (stage, phase), charts in zip(
                tasks, run_concurrently(self.data.sparkSession, *tasks.values())
            )
            for name, bars in charts.items()
            for bar in bars
        ]

    def write(self, sink: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Write the output through `sink`, collecting the report metrics during the write."""
        sink_results = []
        self._counts[:] = self._count(lambda df: sink_results.append(sink(df)))
        return sink_results[0]

    @property
    def _audit(self) -> list:
        self._counts[:] = self._counts or self._count()
        return self._counts

    def _count(
        self, sink: Callable[[DataFrame], None] | None = None
    ) -> tuple[TableShape, list[StageCounts]]:
        """Collect audit metrics, using one scan for the stages before class balancing and one for those after it."""
        stages = [outcome.fitted for outcome in self.outcomes]
        sampling_index = next(
            (index for index, outcome in enumerate(self.outcomes) if outcome.resampled),
            None,
        )
        if sampling_index is None:
            return audit_stages(self.source.df, stages, sink)
        (input_shape, upstream_counts), (balanced_shape, downstream_counts) = (
            run_concurrently(
                self.data.sparkSession,
                lambda: audit_stages(self.source.df, stages[:sampling_index]),
                lambda: audit_stages(
                    self.outcomes[sampling_index].after.df,
                    stages[sampling_index + 1 :],
                    sink,
                ),
            )
        )
        unbalanced_shape = upstream_counts[-1].after if upstream_counts else input_shape
        sampling_counts = StageCounts(
            unbalanced_shape,
            balanced_shape,
            [abs(balanced_shape.row_count - unbalanced_shape.row_count)],
        )
        return input_shape, [*upstream_counts, sampling_counts, *downstream_counts]


def run_plan(df: DataFrame, plan: Plan) -> Run:
    """Fit a plan on a DataFrame without modifying the input. Null, NaN and infinity are treated as missing."""
    source_stats = stats = TableStats(nullify_non_finite(df), plan.exact)
    plan = resolve_plan(stats, plan)
    outcomes = []
    for stage in plan.stages:
        prefetch_quartiles(stage, stats, plan)
        outcomes.append(run_stage(stage, stats, plan))
        stats = outcomes[-1].after
    return Run(plan, source_stats, outcomes)
