"""Helpers for quoting identifiers and building literals in Spark SQL.

Per-column expressions are built as SQL strings, so that a stage over thousands of columns is one
`selectExpr` call. Every name or value that comes from data or from a plan passes through this module.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from prepspark.errors import InputError

# Spark substitutes a config value or environment variable for ${name} in SQL, even within quotes.
VARIABLE_START = "${"
_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .,:+-]*")


def quoted(name: str) -> str:
    """Quote a column name so that it can contain dots, spaces and backticks."""
    if VARIABLE_START in name:
        raise InputError(
            f"Rename the column {name!r}: Spark would read {VARIABLE_START} as the start of a variable"
        )
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return expr(quoted(name))


def double(value: float | None) -> str:
    """Build a full-precision double literal."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if not math.isfinite(value):
        return f"CAST('{value}' AS DOUBLE)"
    return f"({float(value)!r}D)"


def text(value: str | None) -> str:
    """Build a string literal. Values with special characters are hex-encoded, so parser settings can't affect them."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def array(elements: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(elements)})"


def numbers(values: Iterable[float | None], element_type: str = "DOUBLE") -> str:
    """Build a numeric array from one delimited string, which parses much faster than thousands of literals."""
    return (
        f"try_cast(split('{','.join(map(str, values))}', ',') AS ARRAY<{element_type}>)"
    )


def vector(columns: Iterable[str]) -> str:
    """Assemble the named columns into an array of doubles."""
    return array(f"double({quoted(name)})" for name in columns)


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for each row. The conditions must not evaluate to null."""
    return f"size(array_remove({array([*conditions, 'false'])}, false))"
