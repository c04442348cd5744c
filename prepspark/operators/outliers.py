"""Detect outliers by the IQR rule and by z-score, and treat them by clipping, dropping rows or a log transform."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from prepspark.functions import formulas
from prepspark.functions.rounding import round_half_up, percent
from prepspark.functions.sql import double, text
from prepspark.operators.long_form import melt, feature_lookup_sql
from prepspark.operators.quantiles import Quartiles
from prepspark.operators.statistics import (
    TableStats,
    aggregate_features,
    is_feature_outlier,
)
from prepspark.operators.steps import (
    FittedStage,
    Keep,
    LogTransform,
    Step,
    columns_with_strategy,
    fit_and_apply,
    stats_with_sequential_filters,
    get_applicable_strategies,
)
from prepspark.session import run_concurrently

# A z-score outlier lies more than this many sample standard deviations from the mean.
Z_SCORE_THRESHOLD = 3


@dataclass(frozen=True)
class BoundedStep(Step):
    """A step with lower and upper bounds, which are None if the column had no values."""

    lower: float | None
    upper: float | None

    def figures(self) -> dict[str, Any]:
        return {"lower_bound": self.lower, "upper_bound": self.upper}


@dataclass(frozen=True)
class Clip(BoundedStep):
    def touches(self) -> str:
        return formulas.is_out_of_bounds(self.x, double(self.lower), double(self.upper))

    def outputs(self) -> Mapping[str, str]:
        return {
            self.column: formulas.clip(
                f"double({self.x})", double(self.lower), double(self.upper)
            )
        }


@dataclass(frozen=True)
class FilterWithinBounds(BoundedStep):
    """Drop the rows whose value is outside the bounds or missing."""

    def keeps(self) -> str:
        return f"{self.x} >= {double(self.lower)} AND {self.x} <= {double(self.upper)}"


@dataclass(frozen=True)
class OutlierCounts:
    quartiles: Quartiles | None = None
    value_count: int = 0
    iqr_outliers: int = 0
    z_outliers: int = 0

    def record(self) -> dict[str, Any]:
        quartiles = self.quartiles
        lower, upper = quartiles.bounds if quartiles else (None, None)
        return {
            "q1": quartiles and round_half_up(quartiles.q1),
            "q3": quartiles and round_half_up(quartiles.q3),
            "iqr": quartiles and round_half_up(quartiles.iqr),
            "lower_bound": lower,
            "upper_bound": upper,
            "iqr_outliers": self.iqr_outliers,
            "outlier_pct": percent(self.iqr_outliers, self.value_count),
            "z_outliers": self.z_outliers,
        }


def detect_outliers(
    stats: TableStats, columns: Sequence[str]
) -> dict[str, OutlierCounts]:
    """Count each column's values outside its IQR bounds, and those over three standard deviations from its mean."""
    quartiles, moments = run_concurrently(
        stats.df.sparkSession,
        lambda: list(stats.quartiles(columns).values()),
        lambda: list(stats.moments(columns).values()),
    )
    mean_sql = feature_lookup_sql(m.mean for m in moments)
    stddev_sql = feature_lookup_sql(m.sample_deviation for m in moments)
    counts = aggregate_features(
        melt(stats.df, columns),
        {
            "value_count": "count(*)",
            "iqr_outliers": f"count_if({is_feature_outlier(quartiles)})",
            "z_outliers": f"count_if(abs(x - {mean_sql}) > {Z_SCORE_THRESHOLD} * {stddev_sql})",
        },
    )
    return {
        name: OutlierCounts(quartiles[feature], **counts.get(feature, {}))
        for feature, name in enumerate(columns)
    }


def fit_outliers(stats: TableStats, strategies: Mapping[str, str]) -> FittedStage:
    """Fit the outlier strategies in order.

    All bounds are computed on the stage's input. A log transform's shift uses the rows remaining after earlier steps.
    """
    strategies = get_applicable_strategies("outlier", strategies, stats.df)
    steps: dict[str, Step] = {name: Keep(name, "keep") for name in strategies}
    for name, quartiles in stats.quartiles(
        columns_with_strategy(strategies, "winsorize", "drop_rows")
    ).items():
        step_cls = Clip if strategies[name] == "winsorize" else FilterWithinBounds
        steps[name] = step_cls(
            name, strategies[name], *(quartiles.bounds if quartiles else (None, None))
        )
    filtered_stats = stats_with_sequential_filters(
        stats, {name: step.keeps() for name, step in steps.items()}
    )
    for name, moments in filtered_stats.moments(
        columns_with_strategy(strategies, "log_transform")
    ).items():
        steps[name] = LogTransform(name, "log_transform", moments.minimum)
    return FittedStage("outlier", tuple(steps.values()))


def treat_outliers(df: DataFrame, strategies: Mapping[str, str]) -> DataFrame:
    """Fit and apply the outlier strategies. NaN and infinity are treated as missing."""
    return fit_and_apply(fit_outliers, df, strategies)


def dropped_by(stage: FittedStage) -> str:
    """Return SQL for the column name of the first step that drops a row, or null if the row is kept."""
    cases = [
        f"WHEN {step.touches()} THEN {text(step.column)}"
        for step in stage.steps
        if step.keeps()
    ]
    return f"CASE {' '.join(cases)} END" if cases else text(None)
