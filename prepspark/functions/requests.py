"""Supported stages and strategies, and parsing of free-text requests."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_prepend,
    col,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    when,
)

# The stages in their default order.
STAGES = (
    "profiling",
    "imputation",
    "outlier",
    "encoding",
    "transformation",
    "dimensionality",
    "sampling",
)
# Strategies for column-level stages.
COLUMN_STRATEGIES = {
    "imputation": ("mean", "median", "mode", "constant", "drop_column", "drop_rows"),
    "outlier": ("winsorize", "log_transform", "drop_rows", "keep"),
    "encoding": ("onehot", "label", "frequency", "drop", "keep"),
    "transformation": (
        "standard_scaler",
        "minmax_scaler",
        "robust_scaler",
        "log_transform",
        "keep",
    ),
}
# Strategies for table-level stages.
TABLE_STRATEGIES = {
    "dimensionality": ("pca", "select_k_best", "none"),
    "sampling": ("oversample", "undersample", "undersample_all", "smote", "none"),
}
# The (stage, strategy) pairs that require a numeric column.
NUMERIC_ONLY_STRATEGIES = frozenset(
    {("imputation", "mean"), ("imputation", "median")}
    | {
        (stage, name)
        for stage in ("outlier", "transformation")
        for name in COLUMN_STRATEGIES[stage]
        if name != "keep"
    }
)
CLASSIFICATION = "classification"
REGRESSION = "regression"

_QUOTED_NAME = r"""'[^'"\\]*+'|"[^'"\\]*+\""""
_NAME_LIST = r"\A[^\[\]]*+\[([^\]]*+)\]"
_ONLY_NAMES = rf"\A\s*+(?:(?:{_QUOTED_NAME})\s*+(?:,\s*+|\z))*+\z"
_SURROUNDING_WHITESPACE = r"\A\s++|(?<!\s)\s++\z"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def mentions(objective: str, task: str) -> bool:
    """Check whether a learning objective contains the task name, ignoring ASCII case."""
    return task in objective.translate(_ASCII_LOWER)


def column_mentions(objective_col: str, task: str) -> Column:
    """Apply the `mentions` check to a column of objectives."""
    return translate(
        objective_col, string.ascii_uppercase, string.ascii_lowercase
    ).contains(task)


def requested_stages(request_col: str) -> Column:
    """Extract the known stages from a request's first bracketed list of quoted names. Null if it has no such list.

    Names are trimmed, lower-cased and deduplicated, and profiling is prepended if absent. The
    text is only matched against patterns; it is never evaluated.
    """
    list_text = regexp_extract(request_col, _NAME_LIST, 1)
    names = transform(
        regexp_extract_all(list_text, lit(_QUOTED_NAME), 0),
        lambda name: lower(
            regexp_replace(translate(name, "'\"", ""), _SURROUNDING_WHITESPACE, "")
        ),
    )
    known = array_distinct(F.filter(names, lambda name: name.isin(*STAGES)))
    stages = when(array_contains(known, "profiling"), known).otherwise(
        array_prepend(known, "profiling")
    )
    return when(
        col(request_col).rlike(_NAME_LIST) & list_text.rlike(_ONLY_NAMES), stages
    )
