"""A fitted preprocessing pipeline that can be saved, loaded and applied to new data."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StructType,
)

from prepspark.errors import InputError, PlanError
from prepspark.functions.families import nullify_non_finite
from prepspark.operators.steps import FittedStage, Step
from prepspark.plans.stages import Balance
from prepspark.sources import files

_FORMAT_VERSION = 1
_METADATA_FILE = "preparation.json"
_INTEGER_WIDTHS = (ByteType(), ShortType(), IntegerType(), LongType())


@dataclass(frozen=True)
class Preparation:
    """The fitted stages of a run and the schema of their training data."""

    input_schema: StructType
    stages: tuple[FittedStage, ...]
    target: str | None = None

    def stage(self, name: str) -> FittedStage:
        return {stage.name: stage for stage in self.stages}[name]

    def steps(self) -> Iterator[Step]:
        return (step for stage in self.stages for step in stage.steps)

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the fitted stages to a batch or streaming DataFrame. Each row is transformed independently.

        Class balancing applies only to training data. It is skipped for batch input and raises for streaming input.
        """
        stages = self.stages_for(df)
        df = nullify_non_finite(df)
        for stage in stages:
            df = stage.apply(df)
        return df

    def stages_for(self, df: DataFrame) -> list[FittedStage]:
        """Return the stages to apply to `df`, skipping the target's steps if it is missing, as in inference data.

        Raises if any other required column is missing or has a type incompatible with the training schema.
        """
        if df.isStreaming and any(isinstance(step, Balance) for step in self.steps()):
            raise PlanError(
                "This preparation balances classes, which can't be done on a stream"
            )
        skipped_columns = {self.target} - {None, *df.columns}
        stages = [
            replace(
                s,
                steps=tuple(
                    step for step in s.steps if step.column not in skipped_columns
                ),
            )
            for s in self.stages
        ]
        required_columns = {
            name for stage in stages for step in stage.steps for name in step.inputs()
        }
        actual_types = {field.name: field.dataType for field in df.schema}
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is "
            + (
                actual_types[field.name].simpleString()
                if field.name in actual_types
                else "absent"
            )
            for field in self.input_schema
            if field.name in required_columns
            and not _is_compatible_type(actual_types.get(field.name), field.dataType)
        ]
        if mismatches:
            raise InputError(
                f"The table doesn't match the preparation: {'; '.join(mismatches)}"
            )
        return stages

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory as one JSON metadata file plus a Parquet table per large category mapping."""
        table_names = (f"mapping-{number}" for number in count(1))

        def serialize_value(value: Any) -> Any:
            if not isinstance(value, DataFrame):
                return value
            name = next(table_names)
            value.write.parquet(f"{path}/{name}")
            return {"table": name, "schema": value.schema.jsonValue()}

        def serialize_step(step: Step) -> dict[str, Any]:
            return {
                "kind": type(step).__name__,
                **{
                    f.name: serialize_value(getattr(step, f.name)) for f in fields(step)
                },
            }

        metadata = {
            "format": _FORMAT_VERSION,
            "target": self.target,
            "stages": [
                {"name": stage.name, "steps": list(map(serialize_step, stage.steps))}
                for stage in self.stages
            ],
            "input_schema": self.input_schema.jsonValue(),
        }
        files.write_text(
            spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata, indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preparation:
        """Load a saved preparation. The training data is not required."""
        if not files.exists(spark, f"{path}/{_METADATA_FILE}"):
            raise InputError(f"There is no saved preparation in {path}")
        metadata = json.loads(files.read_text(spark, f"{path}/{_METADATA_FILE}"))
        if metadata.get("format") != _FORMAT_VERSION:
            raise InputError(
                f"The preparation in {path} has the unknown format {metadata.get('format')!r}"
            )

        def deserialize_value(value: Any) -> Any:
            if not isinstance(value, dict):
                return value
            return spark.read.schema(StructType.fromJson(value["schema"])).parquet(
                f"{path}/{value['table']}"
            )

        def deserialize_step(entry: dict[str, Any]) -> Step:
            return Step.kinds[entry.pop("kind")](
                **{name: deserialize_value(value) for name, value in entry.items()}
            )

        stages = tuple(
            FittedStage(stage["name"], tuple(map(deserialize_step, stage["steps"])))
            for stage in metadata["stages"]
        )
        return cls(
            StructType.fromJson(metadata["input_schema"]), stages, metadata["target"]
        )


def _is_compatible_type(actual: DataType | None, expected: DataType) -> bool:
    if actual in _INTEGER_WIDTHS and expected in _INTEGER_WIDTHS:
        return _INTEGER_WIDTHS.index(actual) <= _INTEGER_WIDTHS.index(expected)
    return actual == expected or (
        isinstance(actual, NumericType) and expected == DoubleType()
    )
