"""Impute missing values, or drop the rows and columns that contain them."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from prepspark.functions.sql import double, text
from prepspark.operators.statistics import TableStats
from prepspark.operators.steps import (
    DropColumn,
    FittedStage,
    Rewrite,
    Step,
    columns_with_strategy,
    fit_and_apply,
    stats_with_sequential_filters,
    get_applicable_strategies,
)
from prepspark.session import run_concurrently

# Fill value for the constant strategy.
DEFAULT_FILL_VALUE = "Unknown"


@dataclass(frozen=True)
class DropMissing(Step):
    def keeps(self) -> str:
        return f"{self.x} IS NOT NULL"


@dataclass(frozen=True)
class Fill(Rewrite):
    """Cast the column to `data_type` and replace nulls with `fill`, which may be given as a string for any type."""

    fill: float | str | None
    data_type: str

    def value(self) -> str:
        fill_sql = (
            text(self.fill)
            if isinstance(self.fill, str)
            else "NULL" if self.fill is None else double(self.fill)
        )
        return f"coalesce(CAST({self.x} AS {self.data_type}), CAST({fill_sql} AS {self.data_type}))"

    def touches(self) -> str:
        return "false" if self.fill is None else f"{self.x} IS NULL"

    def numeric_fill(self) -> float | None:
        is_number = (
            self.data_type == "double"
            and isinstance(self.fill, float)
            and math.isfinite(self.fill)
        )
        return self.fill if is_number else None

    def figures(self) -> dict[str, Any]:
        return {"fill": self.fill}


def fit_imputation(
    stats: TableStats, strategies: Mapping[str, str], empty_fill: float | None = None
) -> FittedStage:
    """Fit the strategies in order, computing each statistic on the rows that remain after earlier steps.

    Ties for the mode resolve to the smallest value. An all-null column has no mean or median and is filled with
    `empty_fill`, so by default it stays null.
    """
    strategies = get_applicable_strategies("imputation", strategies, stats.df)
    drop_steps = {
        name: DropMissing(name, "drop_rows")
        for name in columns_with_strategy(strategies, "drop_rows")
    }
    filtered_stats = stats_with_sequential_filters(
        stats,
        dict.fromkeys(strategies)
        | {name: step.keeps() for name, step in drop_steps.items()},
    )
    (moments, quartiles), frequencies = run_concurrently(
        stats.df.sparkSession,
        lambda: filtered_stats.moments_and_quartiles(
            columns_with_strategy(strategies, "mean"),
            columns_with_strategy(strategies, "median"),
        ),
        lambda: filtered_stats.frequencies(columns_with_strategy(strategies, "mode")),
    )
    data_types = dict(stats.df.dtypes)

    def build_step(name: str, strategy: str) -> Step:
        match strategy:
            case "mean":
                return Fill(
                    name,
                    strategy,
                    moments[name].mean if moments[name].count else empty_fill,
                    "double",
                )
            case "median":
                return Fill(
                    name,
                    strategy,
                    quartiles[name].median if quartiles[name] else empty_fill,
                    "double",
                )
            case "mode":
                top_values = frequencies[name].top_values
                return Fill(
                    name,
                    strategy,
                    top_values[0][0] if top_values else None,
                    data_types[name],
                )
            case "constant":
                return Fill(name, strategy, DEFAULT_FILL_VALUE, "string")
            case "drop_column":
                return DropColumn(name, strategy)
        return drop_steps[name]

    return FittedStage(
        "imputation",
        tuple(build_step(name, strategy) for name, strategy in strategies.items()),
    )


def impute(df: DataFrame, strategies: Mapping[str, str]) -> DataFrame:
    """Fit and apply the imputation strategies. NaN and infinity are treated as missing."""
    return fit_and_apply(fit_imputation, df, strategies)
