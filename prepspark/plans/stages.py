"""Run a single stage: resolve its strategies, fit them on the stage's input and apply them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame

from prepspark.functions.families import numeric_columns, text_columns
from prepspark.functions.names import looks_like_identifier
from prepspark.functions.requests import CLASSIFICATION, mentions
from prepspark.operators import sampling
from prepspark.operators.classes import ClassBalance
from prepspark.operators.encoding import fit_encoding
from prepspark.operators.imputation import fit_imputation
from prepspark.operators.outliers import fit_outliers
from prepspark.operators.pca import DEFAULT_VARIANCE_SHARE, fit_projection
from prepspark.operators.scaling import fit_scaling
from prepspark.operators.selection import fit_selection
from prepspark.operators.smote import INTERPOLATION_FACTOR, NEIGHBOUR, smote
from prepspark.operators.statistics import TableStats
from prepspark.operators.steps import FittedStage, Step, columns_with_strategy
from prepspark.plans.plan import AUTO, StrategyConfig, Plan
from prepspark.plans.rules import find_target
from prepspark.session import run_concurrently
from prepspark.sources.scratch import materialize


@dataclass(frozen=True)
class Balance(Step):
    """Metadata for a resampling step. Resampling depends on the whole table, so it is never applied to new rows."""

    seed: int

    def inputs(self) -> Sequence[str]:
        return ()

    def figures(self) -> dict[str, Any]:
        return {"seed": self.seed}


@dataclass(frozen=True)
class StageOutcome:
    fitted: FittedStage
    before: TableStats
    after: TableStats
    skip_reason: str | None = None
    balance: ClassBalance | None = None
    warnings: Sequence[str] = ()

    @classmethod
    def applied(cls, fitted: FittedStage, stats: TableStats) -> StageOutcome:
        return cls(fitted, stats, fitted.stats_after(stats) if fitted.steps else stats)

    @classmethod
    def skipped(cls, stage: str, stats: TableStats, reason: str) -> StageOutcome:
        return cls(FittedStage(stage), stats, stats, reason)

    @property
    def resampled(self) -> bool:
        return any(isinstance(step, Balance) for step in self.fitted.steps)


def resolve_plan(stats: TableStats, plan: Plan) -> Plan:
    """Validate the plan against the table and infer any unspecified column roles and stages.

    Roles are resolved once, on the input, so a column created by a stage is a feature regardless of its name.
    """
    df = stats.df
    plan.check(df)
    if plan.has_classes is None:
        plan = replace(
            plan,
            has_classes=plan.target is not None
            or mentions(plan.objective, CLASSIFICATION),
        )
    id_columns = list(
        dict.fromkeys([*plan.identifiers, *filter(looks_like_identifier, df.columns)])
    )
    target, row_number_columns, _ = run_concurrently(
        df.sparkSession,
        lambda: plan.target
        or (find_target(df, plan.objective) if plan.needs_target else None),
        lambda: (
            plan.rules.row_numbers(stats, plan.spared)
            if plan.uses_rules and not id_columns
            else []
        ),
        lambda: (
            stats.distributions(numeric_columns(df)) if plan.stages is None else None
        ),
    )
    plan = replace(plan, target=target, identifiers=[*id_columns, *row_number_columns])
    if plan.stages is not None:
        return plan
    suggestions = plan.rules.stages(stats, class_balance(df, plan))
    return replace(
        plan, stages={entry.stage: AUTO for entry in suggestions if entry.selected}
    )


def class_balance(df: DataFrame, plan: Plan) -> ClassBalance | None:
    """Return the class distribution of a resolved plan's target, or None if it is missing or not a class label."""
    if plan.is_regression or not plan.has_classes or plan.target not in df.columns:
        return None
    return ClassBalance.measure(df, plan.target)


def prefetch_quartiles(stage: str, stats: TableStats, plan: Plan) -> None:
    """Reuse the scans of rule-based imputation to compute the quartiles needed by the next stage's rules."""
    if stage != "imputation" or plan.stages[stage] != AUTO or not plan.exact:
        return
    next_stage = dict(
        pairwise(name for name in plan.stages if name not in ("profiling", "encoding"))
    ).get(stage)
    if next_stage in ("outlier", "transformation") and plan.stages[next_stage] == AUTO:
        stats.count_buckets(numeric_columns(stats.df))
        # Rows with a missing target are dropped, which forces all statistics to be recomputed.
        if not stats.missing_counts().get(plan.target):
            stats.rank_for_filling(numeric_columns(stats.df))


def run_stage(stage: str, stats: TableStats, plan: Plan) -> StageOutcome:
    """Run one stage of a resolved plan."""
    config = plan.stages[stage]
    match stage:
        case "profiling":
            return StageOutcome.applied(FittedStage(stage), stats)
        case "dimensionality":
            return _run_dimensionality_stage(stats, config, plan)
        case "sampling":
            return _run_sampling_stage(stats, config, plan)
    if config != AUTO:
        return _run_column_stage(stage, stats, config, plan)
    strategies = _choose_strategies_by_rule(stage, stats, plan)
    outcome = _run_column_stage(stage, stats, strategies, plan)
    return (
        replace(outcome, warnings=_row_loss_warnings(stats, strategies, plan))
        if stage == "outlier"
        else outcome
    )


def _row_loss_warnings(
    stats: TableStats, strategies: Mapping[str, str], plan: Plan
) -> list[str]:
    """Warn if too many rows may be dropped. Rules apply per column, so small losses add up in a wide table."""
    loss_pct = sum(
        dist.outlier_pct
        for dist in stats.distributions(
            columns_with_strategy(strategies, "drop_rows")
        ).values()
    )
    warning = f"Dropping rare outliers may remove up to {min(loss_pct, 100):.0f}% of the rows; winsorize would keep them"
    return [warning] if loss_pct > plan.rules.warn_above_dropped_pct else []


def _choose_strategies_by_rule(
    stage: str, stats: TableStats, plan: Plan
) -> dict[str, str]:
    """Return rule-based strategies. Targets and IDs are never imputed, and a text target is always label-encoded."""
    rules = plan.rules
    target = plan.target
    excluded_columns = plan.spared
    match stage:
        case "imputation":
            target_strategy = (
                {target: "drop_rows"} if stats.missing_counts().get(target) else {}
            )
            return target_strategy | rules.imputation(stats, excluded_columns)
        case "encoding":
            return rules.encoding(stats, excluded_columns) | (
                {target: "label"} if target in text_columns(stats.df) else {}
            )
        case "outlier":
            return rules.outliers(stats, excluded_columns)
    return rules.scaling(stats, excluded_columns)


def _run_column_stage(
    stage: str, stats: TableStats, strategies: Mapping[str, str], plan: Plan
) -> StageOutcome:
    fit, skip_reason = {
        "imputation": (
            lambda: fit_imputation(stats, strategies, plan.empty_fill),
            "No feature has gaps to treat",
        ),
        "outlier": (
            lambda: fit_outliers(stats, strategies),
            "No column has outliers to treat",
        ),
        "encoding": (
            lambda: fit_encoding(stats, strategies),
            "There is no text column to encode",
        ),
        "transformation": (
            lambda: fit_scaling(stats, strategies),
            "There is no numeric column to scale",
        ),
    }[stage]
    if not strategies:
        return StageOutcome.skipped(stage, stats, skip_reason)
    columns = set(stats.df.columns)
    warnings = [
        f"{stage} ignored {name!r}, which the table lacks"
        for name in strategies
        if name not in columns
    ]
    return replace(StageOutcome.applied(fit(), stats), warnings=warnings)


def _features(df: DataFrame, plan: Plan) -> list[str]:
    return [name for name in numeric_columns(df) if name not in plan.spared]


def _run_dimensionality_stage(
    stats: TableStats, config: StrategyConfig, plan: Plan
) -> StageOutcome:
    stage = "dimensionality"
    df = stats.df
    target = plan.target
    features = _features(df, plan)
    if (config == AUTO or config["strategy"] == "none") and len(
        df.columns
    ) < plan.rules.reduce_from_columns:
        return StageOutcome.skipped(
            stage, stats, f"The table has only {len(df.columns)} columns"
        )
    if config == AUTO:
        suggestion = plan.rules.reduction(stats, features)
        config = {"strategy": suggestion.strategy, "keep": suggestion.k}
    if config["strategy"] == "none":
        return StageOutcome.applied(FittedStage(stage), stats)
    if not features:
        return StageOutcome.skipped(stage, stats, "There are no numeric features")
    if config["strategy"] == "pca":
        fitted, _ = fit_projection(
            df, features, target, config.get("keep") or DEFAULT_VARIANCE_SHARE
        )
        return StageOutcome.applied(fitted, stats)
    if target not in (numeric_columns(df) if plan.is_regression else df.columns):
        return StageOutcome.skipped(
            stage, stats, "There is no target to score the features against"
        )
    return StageOutcome.applied(
        fit_selection(df, features, target, config.get("keep"), plan.is_regression),
        stats,
    )


def _run_sampling_stage(
    stats: TableStats, config: StrategyConfig, plan: Plan
) -> StageOutcome:
    stage = "sampling"
    if plan.is_regression:
        return StageOutcome.skipped(
            stage, stats, "A regression has no classes to balance"
        )
    if config == AUTO and not plan.has_classes:
        return StageOutcome.skipped(
            stage, stats, "The objective is no classification, and no target was named"
        )
    balance = class_balance(
        stats.source_of([plan.target]), replace(plan, has_classes=True)
    )
    if balance is None or not balance.class_count:
        return StageOutcome.skipped(stage, stats, "There is no class label to balance")
    if config == AUTO:
        config = {"strategy": plan.rules.sampling(balance)}
    strategy, warnings = config["strategy"], []
    if strategy == "none":
        return replace(StageOutcome.applied(FittedStage(stage), stats), balance=balance)

    features = _features(stats.df, plan)
    if strategy == "smote" and not features:
        strategy = "oversample"
        warnings = ["There are no numeric features to interpolate, so rows were copied"]
    df, key = (
        (stats.df, plan.row_key)
        if plan.row_key
        else (sampling.with_row_key(stats.df), sampling.ROW_KEY)
    )
    match strategy:
        case "oversample":
            df = sampling.oversample(df, balance, key, plan.seed)
        case "undersample":
            df = sampling.filter_sampled_rows(
                sampling.mark_undersample(df, balance, key, plan.seed)
            )
        case "undersample_all":
            df = sampling.filter_sampled_rows(
                sampling.mark_balanced_sample(df, balance, key, plan.seed)
            )
        case "smote":
            smote_result = smote(df, features, plan.target, key, plan.seed)
            df = smote_result.rows.drop(NEIGHBOUR, INTERPOLATION_FACTOR)
            warnings = smote_result.warnings()
    df = df.drop(sampling.ROW_KEY)
    if config.get("shuffle"):
        shuffled = sampling.shuffle(
            sampling.with_row_key(df), sampling.ROW_KEY, "_row_no", plan.seed
        )
        df = shuffled.drop(sampling.ROW_KEY, "_row_no")
    fitted = FittedStage(stage, (Balance(plan.target, strategy, plan.seed),))
    return StageOutcome(
        fitted,
        stats,
        TableStats(materialize(df, "balanced"), stats.exact),
        None,
        balance,
        warnings,
    )
