"""User-facing run configuration, validated before any data is read."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from prepspark.errors import PlanError
from prepspark.functions.draws import DEFAULT_SEED
from prepspark.functions.families import CATEGORICAL, NUMERICAL, families
from prepspark.functions.requests import (
    COLUMN_STRATEGIES,
    REGRESSION,
    STAGES,
    TABLE_STRATEGIES,
    mentions,
)
from prepspark.operators.steps import validate_strategies
from prepspark.plans.rules import Rules

AUTO = "auto"
StrategyConfig = str | Mapping[str, Any]

_STAGE_OPTIONS = {
    "dimensionality": {"strategy", "keep"},
    "sampling": {"strategy", "shuffle"},
}
_UNSUPERVISED_KEYWORDS = ("cluster", "unsupervised")
_OUTPUT_FAMILY_BY_STRATEGY = {
    "constant": CATEGORICAL,
    "label": NUMERICAL,
    "frequency": NUMERICAL,
}


@dataclass(frozen=True)
class Plan:
    """The ordered stages to run, each with explicit strategies or `AUTO` for rule-based selection.

        Plan({"imputation": {"age": "median"}, "encoding": AUTO, "dimensionality": {"strategy": "pca", "keep": 0.9}})

    Attributes:
        stages: Strategy config per stage. If None, the rules also select the stages. `keep` is a number of features
            or components, or an explained variance ratio. Sampling accepts `"shuffle": True` to shuffle its output.
        objective: Free text. Recognized keywords are "classification", "regression", "cluster" and "unsupervised".
        target: The label column. Inferred if a stage requires one and none is specified.
        has_classes: Whether the rules may apply class balancing. By default, this is allowed if the target is
            specified or the objective is classification.
        identifiers: Columns to exclude from the features, in addition to input columns with ID-like names. If there
            are none of either kind, the rules also exclude integer columns whose values are all unique.
        row_key: A unique integer column. Providing one saves the sampling stage from generating a key.
        empty_fill: Fallback mean or median for an all-null column. By default, the column stays null.
        exact: If False, use approximate quartiles (rank error within 0.1%), which requires fewer passes.
    """

    stages: Mapping[str, StrategyConfig] | None = None
    objective: str = ""
    target: str | None = None
    identifiers: Sequence[str] = ()
    row_key: str | None = None
    empty_fill: float | None = None
    exact: bool = True
    seed: int = DEFAULT_SEED
    rules: Rules = Rules()
    has_classes: bool | None = None

    def __post_init__(self) -> None:
        for stage, config in (self.stages or {}).items():
            _validate_strategy_config(stage, config)

    @classmethod
    def from_json(cls, json_str: str) -> Plan:
        try:
            params = json.loads(json_str)
            return cls(**{**params, "rules": Rules(**params.get("rules", {}))})
        except (ValueError, TypeError, AttributeError) as error:
            raise PlanError(f"This is not a plan: {error}") from error

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    @property
    def is_regression(self) -> bool:
        return mentions(self.objective, REGRESSION)

    @property
    def needs_target(self) -> bool:
        may_be_supervised = not any(
            mentions(self.objective, keyword) for keyword in _UNSUPERVISED_KEYWORDS
        )
        if self.stages is None:
            return may_be_supervised
        return any(
            (
                may_be_supervised
                if config == AUTO
                else stage in TABLE_STRATEGIES
                and config["strategy"] not in ("none", "pca")
            )
            for stage, config in self.stages.items()
            if stage != "profiling" and not (stage == "sampling" and self.is_regression)
        )

    @property
    def uses_rules(self) -> bool:
        return self.stages is None or AUTO in (
            config for stage, config in self.stages.items() if stage != "profiling"
        )

    @property
    def spared(self) -> set[str]:
        """The columns explicitly excluded from the features: the target, row key and identifiers."""
        return {self.target, self.row_key, *self.identifiers} - {None}

    def check(self, df: DataFrame) -> None:
        """Raise `PlanError` if the plan is incompatible with the schema, tracking column types across stages."""
        column_families = families(df)
        if missing_columns := self.spared - set(column_families):
            raise PlanError(f"The table has no columns {sorted(missing_columns)}")
        if self.row_key and not isinstance(
            df.schema[self.row_key].dataType, IntegralType
        ):
            raise PlanError(f"The row key {self.row_key!r} must be an integer column")
        for stage, config in (self.stages or {}).items():
            if stage not in COLUMN_STRATEGIES:
                continue
            if config == AUTO:
                # Downstream types depend on the data, so each remaining stage validates them at runtime.
                return
            validate_strategies(stage, config, column_families)
            column_families |= {
                name: _OUTPUT_FAMILY_BY_STRATEGY[strategy]
                for name, strategy in config.items()
                if strategy in _OUTPUT_FAMILY_BY_STRATEGY
            }


def _validate_strategy_config(stage: str, config: StrategyConfig) -> None:
    if stage not in STAGES:
        raise PlanError(f"There is no stage {stage!r}; choose from {STAGES}")
    if config == AUTO:
        return
    if stage == "profiling" or not isinstance(config, Mapping):
        raise PlanError(f"{config!r} is no choice of strategies for {stage}")
    if stage in COLUMN_STRATEGIES:
        validate_strategies(stage, config, {})
        return
    if config.get("strategy") not in TABLE_STRATEGIES[stage]:
        raise PlanError(
            f"{stage} has no strategy {config.get('strategy')!r}; choose from {TABLE_STRATEGIES[stage]}"
        )
    if unknown_options := set(config) - _STAGE_OPTIONS[stage]:
        raise PlanError(f"{stage} has no options {sorted(unknown_options)}")
    keep = config.get("keep", 1)
    is_variance_ratio = (
        config["strategy"] == "pca" and isinstance(keep, float) and 0 < keep < 1
    )
    if not is_variance_ratio and not (isinstance(keep, int) and keep > 0):
        raise PlanError(
            f"{stage} can't keep {keep!r}: give a positive integer, or for pca a share below 1"
        )
