"""Column type families and the shared definition of a missing value."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from prepspark.errors import InputError
from prepspark.functions.sql import quoted

NUMERICAL = "numerical"
CATEGORICAL = "categorical"
OTHER = "other"

_FLOATING_TYPES = (FloatType, DoubleType)
_SCALAR_TYPES = (
    NumericType,
    StringType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def family(data_type: DataType) -> str:
    """Classify a type. Numbers and strings are prepared; booleans, dates and nested types pass through as `OTHER`."""
    if isinstance(data_type, NumericType):
        return NUMERICAL
    return CATEGORICAL if isinstance(data_type, StringType) else OTHER


def families(df: DataFrame) -> dict[str, str]:
    return {field.name: family(field.dataType) for field in df.schema}


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        name for name, type_family in families(df).items() if type_family == NUMERICAL
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [
        name for name, type_family in families(df).items() if type_family == CATEGORICAL
    ]


def scalar_columns(df: DataFrame) -> list[str]:
    """Return the columns whose values can be counted, sorted and stored as strings."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, _SCALAR_TYPES)
    ]


def require_numeric(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `InputError` unless all the columns exist and are numeric."""
    numeric_cols = set(numeric_columns(df))
    invalid_cols = [name for name in columns if name not in numeric_cols]
    if invalid_cols:
        raise InputError(f"These columns are absent or not numeric: {invalid_cols}")


def is_finite(x: str) -> str:
    """Build a predicate that is false for infinity and for NaN, which Spark orders above infinity."""
    return f"abs({x}) < double('Infinity')"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, so that null is the only missing value downstream."""
    return df.selectExpr(
        *(
            (
                f"IF({is_finite(quoted(field.name))}, {quoted(field.name)}, NULL) AS {quoted(field.name)}"
                if isinstance(field.dataType, _FLOATING_TYPES)
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"


def drop_incomplete_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows of a raw table that have null, NaN or infinity in any of the columns."""
    float_cols = {
        field.name for field in df.schema if isinstance(field.dataType, _FLOATING_TYPES)
    }
    return df.filter(
        " AND ".join(
            is_finite(quoted(c)) if c in float_cols else all_not_null([c])
            for c in columns
        )
    )


def vector_validation_error(name: str, length: int) -> str:
    """Return an error code if an array column isn't a vector of `length` finite numbers, otherwise null."""
    values = quoted(name)
    # array_contains returns null if the array contains a null and has no match.
    has_missing = f"array_contains({values}, float('NaN')) IS NOT FALSE"
    all_finite = (
        f"{is_finite(f'array_min({values})')} AND {is_finite(f'array_max({values})')}"
    )
    return f"""CASE
        WHEN {values} IS NULL THEN 'no_vector'
        WHEN size({values}) <> {length} THEN 'wrong_length'
        WHEN {has_missing} OR NOT ({all_finite}) THEN 'missing_element'
    END"""
