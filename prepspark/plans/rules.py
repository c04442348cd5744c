"""Rules for selecting the target, stages and strategies from table statistics."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from prepspark.functions.families import numeric_columns, text_columns
from prepspark.functions.requests import CLASSIFICATION, REGRESSION, mentions
from prepspark.functions.rounding import percent
from prepspark.operators.classes import ClassBalance
from prepspark.operators.matrices import correlations
from prepspark.operators.profile import find_target_candidates
from prepspark.operators.selection import default_k
from prepspark.operators.statistics import Distribution, TableStats
from prepspark.operators.steps import columns_with_strategy
from prepspark.session import run_concurrently


@dataclass(frozen=True)
class StageAdvice:
    stage: str
    selected: bool
    evidence: Sequence[str] = ()


@dataclass(frozen=True)
class ReductionAdvice:
    column_count: int
    few_rows: bool
    correlated_pairs: int
    strategy: str
    k: int | None = None


@dataclass(frozen=True)
class Rules:
    """Selection rules and their thresholds. Within each rule, the first matching condition takes precedence.

    Rules use the same metrics as the profile: percentages are rounded to two decimals, and outliers are detected
    with the unrounded bounds.
    """

    drop_column_above_pct: float = 60
    constant_above_pct: float = 30
    skew_limit: float = 1
    winsorize_above_pct: float = 20
    drop_rows_below_pct: float = 2
    warn_above_dropped_pct: float = 25
    free_text_above_pct: float = 90
    label_up_to: int = 2
    onehot_up_to: int = 20
    reduce_from_columns: int = 10
    pca_from_columns: int = 15
    strong_correlation: float = 0.8
    pca_above_pairs_pct: float = 30
    few_rows_per_column: int = 10
    smote_from_rows: int = 500
    unique_id_from_rows: int = 100

    def stages(
        self, stats: TableStats, balance: ClassBalance | None
    ) -> list[StageAdvice]:
        """Recommend stages for the raw data, with the columns that trigger each. `balance` is None for regression."""
        df = stats.df
        missing_counts, distributions = run_concurrently(
            df.sparkSession,
            stats.missing_counts,
            lambda: stats.distributions(numeric_columns(df)),
        )
        columns_by_stage = {
            "imputation": [name for name, count in missing_counts.items() if count],
            "outlier": [name for name, dist in distributions.items() if dist.outliers],
            "encoding": text_columns(df),
            "transformation": [
                name
                for name, dist in distributions.items()
                if abs(dist.skewness or 0) > self.skew_limit
            ],
        }
        return [
            StageAdvice("profiling", True),
            *(
                StageAdvice(stage, bool(columns), columns)
                for stage, columns in columns_by_stage.items()
            ),
            StageAdvice("dimensionality", len(df.columns) >= self.reduce_from_columns),
            StageAdvice("sampling", balance is not None and balance.is_imbalanced),
        ]

    def imputation(
        self, stats: TableStats, spared: Collection[str] = ()
    ) -> dict[str, str]:
        """Select an imputation strategy for each numeric or text column with missing values."""
        numeric_cols = set(numeric_columns(stats.df))
        text_cols = set(text_columns(stats.df))
        missing_pct = {
            name: percent(count, stats.row_count())
            for name, count in stats.missing_counts().items()
            if count
            and name not in spared
            and (name in numeric_cols or name in text_cols)
        }
        imputable_cols = [
            name
            for name, pct in missing_pct.items()
            if pct <= self.drop_column_above_pct
        ]
        distributions = stats.distributions(
            [name for name in imputable_cols if name in numeric_cols]
        )

        def select_strategy(name: str) -> str:
            if name not in imputable_cols:
                return "drop_column"
            if name in text_cols:
                return (
                    "constant"
                    if missing_pct[name] > self.constant_above_pct
                    else "mode"
                )
            is_skewed = abs(distributions[name].skewness or 0) > self.skew_limit
            return "median" if is_skewed or distributions[name].outliers else "mean"

        return {name: select_strategy(name) for name in missing_pct}

    def outliers(
        self, stats: TableStats, spared: Collection[str] = ()
    ) -> dict[str, str]:
        """Select a strategy for each column with outliers, ordering those that drop rows first."""
        distributions = stats.distributions(numeric_columns(stats.df))
        outlier_pct = {
            name: dist.outlier_pct
            for name, dist in distributions.items()
            if dist.outliers
        }

        def select_strategy(name: str) -> str:
            if name in spared:
                return "keep"
            if outlier_pct[name] > self.winsorize_above_pct:
                return "winsorize"
            if outlier_pct[name] < self.drop_rows_below_pct:
                return "drop_rows"
            return (
                "log_transform"
                if (distributions[name].skewness or 0) > self.skew_limit
                else "winsorize"
            )

        strategies = {name: select_strategy(name) for name in outlier_pct}
        return (
            dict.fromkeys(columns_with_strategy(strategies, "drop_rows"), "drop_rows")
            | strategies
        )

    def encoding(
        self, stats: TableStats, spared: Collection[str] = ()
    ) -> dict[str, str]:
        """Select an encoding strategy for each text column. Nearly unique columns, such as names, are dropped."""
        columns = [name for name in text_columns(stats.df) if name not in spared]
        frequencies, row_count = run_concurrently(
            stats.df.sparkSession, lambda: stats.frequencies(columns), stats.row_count
        )

        def select_strategy(distinct_count: int) -> str:
            if 100 * distinct_count > self.free_text_above_pct * row_count:
                return "drop"
            if distinct_count <= self.label_up_to:
                return "label"
            return "onehot" if distinct_count <= self.onehot_up_to else "frequency"

        return {
            name: select_strategy(freq_stats.distinct_count)
            for name, freq_stats in frequencies.items()
        }

    def scaling(
        self, stats: TableStats, spared: Collection[str] = ()
    ) -> dict[str, str]:
        """Select a scaling strategy for each numeric column."""

        def select_strategy(name: str, dist: Distribution) -> str:
            if name in spared or dist.is_indicator:
                return "keep"
            if (dist.skewness or 0) > self.skew_limit:
                return "log_transform"
            return "robust_scaler" if dist.outliers else "standard_scaler"

        return {
            name: select_strategy(name, dist)
            for name, dist in stats.distributions(numeric_columns(stats.df)).items()
        }

    def reduction(self, stats: TableStats, features: Sequence[str]) -> ReductionAdvice:
        """Recommend PCA, feature selection or no reduction for the given features plus one target column."""
        pairs, row_count = run_concurrently(
            stats.df.sparkSession,
            lambda: correlations(stats.df, features),
            stats.row_count,
        )
        column_count = len(features) + 1
        correlated_pair_count = sum(
            abs(pair.correlation or 0) > self.strong_correlation for pair in pairs
        )
        metrics = (
            column_count,
            row_count < self.few_rows_per_column * column_count,
            correlated_pair_count,
        )
        if column_count < self.reduce_from_columns:
            return ReductionAdvice(*metrics, "none")
        if (
            column_count >= self.pca_from_columns
            and 100 * correlated_pair_count > self.pca_above_pairs_pct * len(pairs)
        ):
            return ReductionAdvice(*metrics, "pca")
        return ReductionAdvice(*metrics, "select_k_best", default_k(column_count))

    def sampling(self, balance: ClassBalance) -> str:
        """Select a resampling strategy. Small tables are oversampled, as they have too few neighbours for SMOTE."""
        if not balance.is_imbalanced:
            return "none"
        return "smote" if balance.row_count >= self.smote_from_rows else "oversample"

    def row_numbers(self, stats: TableStats, spared: Collection[str] = ()) -> list[str]:
        """Return unique integer columns as likely IDs, unless the table is too small for uniqueness to be meaningful."""
        integer_cols = [
            field.name
            for field in stats.df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        unique_cols = stats.unique_columns(
            [name for name in integer_cols if name not in spared]
        )
        return (
            unique_cols
            if unique_cols and stats.row_count() >= self.unique_id_from_rows
            else []
        )


def find_target(df: DataFrame, objective: str) -> str:
    """Infer the most likely target column.

    Use the first binary column for classification or the last numeric column for regression. Otherwise, fall
    back to the first column with 2 to 10 distinct values, and then to the last column.
    """
    candidates = find_target_candidates(df)
    numeric_cols = numeric_columns(df)
    binary_cols = [
        name for name, distinct_count in candidates.items() if distinct_count == 2
    ]
    if binary_cols and mentions(objective, CLASSIFICATION):
        return binary_cols[0]
    if numeric_cols and mentions(objective, REGRESSION):
        return numeric_cols[-1]
    return next(iter(candidates), df.columns[-1])
