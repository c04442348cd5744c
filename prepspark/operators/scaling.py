"""Feature scaling for numeric columns.

The `pyspark.ml` scalers use the sample standard deviation, approximate quartiles and map a constant column
to 0.5. These follow scikit-learn instead, and are plain column expressions that Spark can prune and fuse.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from prepspark.functions.formulas import rescale
from prepspark.functions.sql import double
from prepspark.operators.statistics import TableStats
from prepspark.operators.steps import (
    FittedStage,
    Keep,
    LogTransform,
    Rewrite,
    Step,
    columns_with_strategy,
    fit_and_apply,
    get_applicable_strategies,
)


@dataclass(frozen=True)
class StandardScale(Rewrite):
    mean: float | None
    deviation: float | None

    def value(self) -> str:
        return rescale(f"double({self.x})", double(self.mean), double(self.deviation))

    def figures(self) -> dict[str, Any]:
        return {"mean": self.mean, "deviation": self.deviation}


@dataclass(frozen=True)
class MinMaxScale(Rewrite):
    minimum: float | None
    maximum: float | None

    def value(self) -> str:
        min_sql = double(self.minimum)
        max_sql = double(self.maximum)
        return rescale(f"double({self.x})", min_sql, f"({max_sql} - {min_sql})")

    def figures(self) -> dict[str, Any]:
        return {"minimum": self.minimum, "maximum": self.maximum}


@dataclass(frozen=True)
class RobustScale(Rewrite):
    median: float | None
    iqr: float | None

    def value(self) -> str:
        return rescale(f"double({self.x})", double(self.median), double(self.iqr))

    def figures(self) -> dict[str, Any]:
        return {"median": self.median, "iqr": self.iqr}


def fit_scaling(stats: TableStats, strategies: Mapping[str, str]) -> FittedStage:
    """Fit one scaler per column. Missing values are ignored during fitting and remain missing after scaling."""
    strategies = get_applicable_strategies("transformation", strategies, stats.df)
    moments, quartiles = stats.moments_and_quartiles(
        columns_with_strategy(
            strategies, "standard_scaler", "minmax_scaler", "log_transform"
        ),
        columns_with_strategy(strategies, "robust_scaler"),
    )

    def build_step(name: str, strategy: str) -> Step:
        match strategy:
            case "standard_scaler":
                return StandardScale(
                    name,
                    strategy,
                    moments[name].mean,
                    moments[name].population_deviation,
                )
            case "minmax_scaler":
                return MinMaxScale(
                    name, strategy, moments[name].minimum, moments[name].maximum
                )
            case "robust_scaler":
                col_quartiles = quartiles[name]
                return RobustScale(
                    name,
                    strategy,
                    col_quartiles and col_quartiles.median,
                    col_quartiles and col_quartiles.iqr,
                )
            case "log_transform":
                return LogTransform(name, strategy, moments[name].minimum)
        return Keep(name, strategy)

    return FittedStage(
        "transformation",
        tuple(build_step(name, strategy) for name, strategy in strategies.items()),
    )


def scale(df: DataFrame, strategies: Mapping[str, str]) -> DataFrame:
    """Fit and apply the scaling strategies to `df`. NaN and infinity are treated as missing."""
    return fit_and_apply(fit_scaling, df, strategies)
