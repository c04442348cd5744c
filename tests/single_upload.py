"""A pandas reference implementation that processes one upload at a time, used to verify the multi-upload jobs."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from prepspark.functions.csv_text import MISSING_TOKENS
from prepspark.functions.rounding import percent
from tests import brute_force
from tests.support import load

_NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


@dataclass
class Upload:
    """A parsed upload. `frame` is indexed by line number, and its 1-based column numbers are the keys of `names`."""

    upload_id: int
    names: dict[int, str]
    frame: pd.DataFrame
    objective: str | None

    def target(self) -> int:
        distinct_counts = self.frame.nunique()
        objective = self.objective.lower()
        candidates = [
            *(
                col
                for col in self.frame
                if distinct_counts[col] == 2 and "classification" in objective
            ),
            *(
                col
                for col in reversed(get_numeric_columns(self.frame))
                if "regression" in objective
            ),
            *(col for col in self.frame if 2 <= distinct_counts[col] <= 10),
        ]
        return candidates[0] if candidates else len(self.names)

    def has_classes(self) -> bool:
        objective = (self.objective or "").lower()
        is_classification = (
            "classification" in objective and "regression" not in objective
        )
        return is_classification and 2 <= self.frame[self.target()].nunique() <= 10

    def identifiers(self) -> list[int]:
        return [
            col
            for col in get_numeric_columns(self.frame)
            if self.names[col].endswith("_id")
        ]

    def features(self) -> list[int]:
        return [
            col
            for col in get_numeric_columns(self.frame)
            if col not in (self.target(), *self.identifiers())
        ]


def get_numeric_columns(df: pd.DataFrame) -> list:
    return list(df.select_dtypes("float"))


def typed(x: pd.Series) -> pd.Series:
    return (
        x.astype(float)
        if all(_NUMBER_PATTERN.fullmatch(str(value)) for value in x.dropna())
        else x
    )


def split(line: str) -> list[str] | None:
    try:
        return next(csv.reader([line], strict=True)) if line.strip(" ") else None
    except csv.Error:
        return None


def parse_upload(
    upload_id: int, lines: pd.DataFrame, objective: str | None = None
) -> Upload | None:
    records = {
        line_no: fields
        for line_no, line in sorted(zip(lines.line_no, lines.line_text))
        if (fields := split(line))
    }
    if 0 not in records:
        return None
    names = dict(enumerate(records.pop(0), 1))
    rows = {
        line_no: row + [""] * (len(names) - len(row))
        for line_no, row in records.items()
        if len(row) <= len(names)
    }
    raw_df = pd.DataFrame(rows.values(), list(rows), list(names), object)
    df = pd.DataFrame(
        {
            col: typed(x.where(~x.isin(MISSING_TOKENS), None))
            for col, x in raw_df.items()
        }
    )
    return Upload(upload_id, names, df, objective)


def iter_uploads(data_dir: str) -> Iterator[Upload]:
    objectives = load(data_dir, "uploads").set_index("upload_id").learning_objective
    files = load(data_dir, "upload_lines").groupby("upload_id")
    return filter(
        None,
        (
            parse_upload(upload_id, lines, objectives.get(upload_id))
            for upload_id, lines in files
        ),
    )


def by_rule(stage: str, x: pd.Series, is_target: bool, is_derived: bool) -> str | None:
    is_text = x.dtype != float
    outlier_count = 0
    skew = 0
    if not is_text and x.count():
        q1, q3 = x.quantile([0.25, 0.75])
        outlier_count = int(
            (
                (x < q1 - 1.5 * (q3 - q1) - 1e-9) | (x > q3 + 1.5 * (q3 - q1) + 1e-9)
            ).sum()
        )
        skew = x.skew() if x.count() > 2 and x.nunique() > 1 else 0
    if stage == "imputation" and x.hasnans:
        missing_pct = percent(int(x.isna().sum()), len(x))
        if is_target or missing_pct > 60:
            return "drop_rows" if is_target else "drop_column"
        if is_text:
            return "constant" if missing_pct > 30 else "mode"
        return "median" if outlier_count or abs(skew) > 1 else "mean"
    if stage == "encoding" and is_text:
        if x.nunique() > 0.9 * len(x) and not is_target:
            return "drop"
        return (
            "label"
            if is_target or x.nunique() < 3
            else "onehot" if x.nunique() < 21 else "frequency"
        )
    if is_text or is_target or is_derived or x.dropna().isin([0, 1]).all():
        return None
    if stage == "outlier" and outlier_count:
        outlier_pct = percent(outlier_count, int(x.count()))
        return (
            "drop_rows"
            if outlier_pct < 2
            else "log_transform" if outlier_pct <= 20 and skew > 1 else "winsorize"
        )
    if stage == "transformation":
        return (
            "log_transform"
            if skew > 1
            else "robust_scaler" if outlier_count else "standard_scaler"
        )
    return None


def treated(
    x: pd.Series, strategy: str, bounds: tuple[float, float] | None
) -> pd.Series:
    if not x.count() and strategy != "constant":
        return x
    transforms = {
        "mean": lambda: x.fillna(x.min() if x.nunique() == 1 else x.mean()),
        "median": lambda: x.fillna(x.median()),
        "mode": lambda: x.fillna(x.mode()[0]),
        "constant": lambda: (
            x.map(lambda value: "Unknown" if pd.isna(value) else as_text(value))
            if x.hasnans
            else x
        ),
        "winsorize": lambda: x.clip(*bounds),
        "log_transform": lambda: np.log(x if x.min() > 0 else x - x.min() + 1),
        "standard_scaler": lambda: (
            x * 0 if x.nunique() == 1 else (x - x.mean()) / x.std(ddof=0)
        ),
        "minmax_scaler": lambda: (x - x.min()) / (x.max() - x.min() or 1),
        "robust_scaler": lambda: (x - x.median())
        / (x.quantile(0.75) - x.quantile(0.25) or 1),
        "label": lambda: x.map(
            {
                value: float(code)
                for code, value in enumerate(sorted(x.dropna().unique()))
            }
        ),
        "frequency": lambda: x.map(x.value_counts(normalize=True)),
    }
    return transforms.get(strategy, lambda: x)()


def as_text(value: str | float) -> str:
    return (
        str(int(value))
        if isinstance(value, float) and value.is_integer()
        else str(value)
    )


def apply_steps(df: pd.DataFrame, stage: str, steps: dict) -> pd.DataFrame:
    """Apply one stage's per-column strategies in order. One-hot columns are named `<source column>_<value>`."""
    input_df, df, dummies = df, df.copy(), {}
    for col, strategy in steps.items():
        x = df[col]
        bounds = (
            brute_force.bounds(input_df[col])
            if stage == "outlier" and strategy != "keep"
            else None
        )
        if strategy == "drop_rows":
            df = df[x.between(*bounds) if bounds else x.notna()].copy()
        elif strategy in ("drop", "drop_column", "onehot"):
            categories = sorted(df.pop(col).dropna().unique()) * (strategy == "onehot")
            dummies[col] = [
                (x == value).astype(float).rename(f"{col}_{as_text(value)}")
                for value in categories
            ]
        else:
            df[col] = treated(x, strategy, bounds)
    columns = [
        *(typed(x) for _, x in df.items()),
        *(dummy for col in input_df for dummy in dummies.get(col, ())),
    ]
    return pd.DataFrame({x.name: x for x in columns}, df.index)


def select_steps_by_rule(
    df: pd.DataFrame, stage: str, target: int | None, excluded: list, derived: set
) -> dict:
    strategies = {
        col: strategy
        for col, x in df.items()
        if col not in excluded
        and (
            strategy := by_rule(
                stage, x, col == target, col in derived or isinstance(col, str)
            )
        )
    }
    return dict(sorted(strategies.items(), key=lambda step: step[1] != "drop_rows"))
