"""Fitted steps: the row-level transformations that a stage applies once its statistics are computed.

A step stores plain values, so it can be saved and later applied to another table or a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame

from prepspark.errors import PlanError
from prepspark.functions import formulas
from prepspark.functions.families import (
    NUMERICAL,
    nullify_non_finite,
    families,
    scalar_columns,
)
from prepspark.functions.requests import COLUMN_STRATEGIES, NUMERIC_ONLY_STRATEGIES
from prepspark.functions.sql import double, quoted
from prepspark.operators.statistics import TableStats

_SCALAR_ONLY_STRATEGIES = frozenset({"mode", "onehot", "label", "frequency"})


@dataclass(frozen=True)
class Step:
    """Base class for fitted steps, a no-op by default. `column` is None for table-level steps."""

    column: str | None
    strategy: str

    kinds: ClassVar[dict[str, type[Step]]] = {}

    def __init_subclass__(cls) -> None:
        Step.kinds[cls.__name__] = cls

    @property
    def x(self) -> str:
        """The step's column as a quoted SQL identifier."""
        return quoted(self.column)

    def inputs(self) -> Sequence[str]:
        """Return the columns that the step reads."""
        return [] if self.column is None else [self.column]

    def keeps(self) -> str | None:
        """Return the SQL predicate for rows to keep, or None if the step doesn't filter rows."""
        return None

    def touches(self) -> str:
        """Return the SQL predicate for rows that count as affected by the step."""
        condition = self.keeps()
        return "false" if condition is None else f"({condition}) IS NOT TRUE"

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the helper columns that `outputs` uses."""
        return df

    def outputs(self) -> Mapping[str, str]:
        """Return SQL expressions by output column. Existing columns are replaced in place and new ones appended."""
        return {}

    def numeric_fill(self) -> float | None:
        """Return the finite number used to impute nulls, if the step leaves non-null values unchanged."""
        return None

    def removes(self) -> Sequence[str]:
        return ()

    def moves_last(self) -> Sequence[str]:
        return ()

    def figures(self) -> dict[str, Any]:
        """Return the fitted values to show in reports."""
        return {}

    def record(self) -> dict[str, Any]:
        return {"column_name": self.column, "strategy": self.strategy, **self.figures()}


@dataclass(frozen=True)
class Keep(Step):
    def inputs(self) -> Sequence[str]:
        return ()


@dataclass(frozen=True)
class DropColumn(Step):
    def inputs(self) -> Sequence[str]:
        return ()

    def removes(self) -> Sequence[str]:
        return [self.column]


@dataclass(frozen=True)
class Refit(Step):
    """A strategy stored without fitted values, to be refitted on each new batch."""

    def outputs(self) -> Mapping[str, str]:
        raise PlanError(
            f"{self.strategy} for {self.column!r} has no fitted values; use rerun_with_refit"
        )


@dataclass(frozen=True)
class Rewrite(Step):
    """A step that replaces its column with the SQL expression returned by `value`."""

    def value(self) -> str:
        raise NotImplementedError

    def touches(self) -> str:
        return f"{self.x} IS NOT NULL"

    def outputs(self) -> Mapping[str, str]:
        return {self.column: self.value()}


@dataclass(frozen=True)
class LogTransform(Rewrite):
    """Natural log, shifted if the fitted minimum isn't positive. New values outside the log's domain become null."""

    minimum: float | None

    def value(self) -> str:
        return formulas.log_transform(f"double({self.x})", double(self.minimum))

    def figures(self) -> dict[str, Any]:
        if self.minimum is None:
            return {"shift": None}
        return {"shift": 0.0 if self.minimum > 0 else 1 - self.minimum}


@dataclass(frozen=True)
class FittedStage:
    """A stage's fitted steps, at most one per column, applied as a single filter and projection."""

    name: str
    steps: tuple[Step, ...] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        conditions = self.conditions()
        return self.rewrite(df.filter(" AND ".join(conditions)) if conditions else df)

    def conditions(self) -> list[str]:
        return [f"({condition})" for step in self.steps if (condition := step.keeps())]

    def rewrite(self, df: DataFrame) -> DataFrame:
        """Apply the column transformations without filtering rows."""
        if not self.steps:
            return df
        projection = {name: quoted(name) for name in df.columns}
        for step in self.steps:
            df = step.attach(df)
            for name in step.removes():
                projection.pop(name, None)
            projection.update(
                {
                    name: f"{sql} AS {quoted(name)}"
                    for name, sql in step.outputs().items()
                }
            )
            projection.update(
                {
                    name: projection.pop(name)
                    for name in step.moves_last()
                    if name in projection
                }
            )
        return df.selectExpr(*projection.values())

    def stats_after(self, stats: TableStats) -> TableStats:
        """Apply the stage and return statistics for its output, reusing cached results that are still valid."""
        result_df = self.apply(stats.df)
        if self.conditions():
            return TableStats(result_df, stats.exact)
        changed_columns = {name for step in self.steps for name in step.outputs()}
        fill_values = {
            step.column: value
            for step in self.steps
            if (value := step.numeric_fill()) is not None
        }
        return stats.carried_to(
            result_df, set(result_df.columns) - changed_columns, fill_values
        )

    def step_for(self, column: str) -> Step:
        return {step.column: step for step in self.steps}[column]

    def records(self) -> list[dict[str, Any]]:
        return [step.record() for step in self.steps]


def fit_and_apply(
    fit: Callable[[TableStats, Mapping[str, str]], FittedStage],
    df: DataFrame,
    strategies: Mapping[str, str],
) -> DataFrame:
    clean_df = nullify_non_finite(df)
    return fit(TableStats(clean_df), strategies).apply(clean_df)


def validate_strategies(
    stage: str, strategies: Mapping[str, str], column_families: Mapping[str, str]
) -> None:
    """Raise `PlanError` if a strategy is unknown or incompatible with its column's type family."""
    for name, strategy in strategies.items():
        if strategy not in COLUMN_STRATEGIES[stage]:
            raise PlanError(
                f"{stage} has no strategy {strategy!r}; choose from {COLUMN_STRATEGIES[stage]}"
            )
        if (stage, strategy) in NUMERIC_ONLY_STRATEGIES and column_families.get(
            name, NUMERICAL
        ) != NUMERICAL:
            raise PlanError(
                f"{stage} strategy {strategy!r} needs numbers, but {name!r} isn't numeric"
            )


def get_applicable_strategies(
    stage: str, strategies: Mapping[str, str], df: DataFrame
) -> dict[str, str]:
    """Validate the strategies and return those whose columns exist in `df`."""
    column_families = families(df)
    validate_strategies(stage, strategies, column_families)
    applicable = {
        name: strategy
        for name, strategy in strategies.items()
        if name in column_families
    }
    non_scalar_columns = {
        name
        for name, strategy in applicable.items()
        if strategy in _SCALAR_ONLY_STRATEGIES
    } - set(scalar_columns(df))
    if non_scalar_columns:
        raise PlanError(
            f"{stage} can't treat nested or binary values as categories: {sorted(non_scalar_columns)}"
        )
    return applicable


def columns_with_strategy(
    strategies: Mapping[str, str], *strategy_names: str
) -> list[str]:
    return [name for name, strategy in strategies.items() if strategy in strategy_names]


def first_failed_filter_sql(filters: Sequence[str | None]) -> str:
    """Return SQL for the index of the first filter that a row fails, or `len(filters)` if it passes them all."""
    cases = [
        f"WHEN ({condition}) IS NOT TRUE THEN {index}"
        for index, condition in enumerate(filters)
        if condition
    ]
    return (
        f"CASE {' '.join(cases)} ELSE {len(filters)} END"
        if cases
        else str(len(filters))
    )


def stats_with_sequential_filters(
    stats: TableStats, filters: Mapping[str, str | None]
) -> TableStats:
    """Return statistics in which each column covers only the rows that pass the filters of earlier columns.

    `filters` maps every step's column, in order, to its filter condition or None. Values are masked with null
    instead of dropping their rows, so all steps of the ordered stage are fitted in the same scans.
    """
    if not any(filters.values()):
        return stats
    tagged_df = stats.df.selectExpr(
        "*", f"{first_failed_filter_sql(list(filters.values()))} AS _reached"
    )
    masked_exprs = (
        f"IF(_reached >= {index}, {quoted(name)}, NULL) AS {quoted(name)}"
        for index, name in enumerate(filters)
    )
    return TableStats(tagged_df.selectExpr(*masked_exprs), stats.exact)
