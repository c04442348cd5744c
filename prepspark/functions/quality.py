"""SQL expressions for the 0 to 100 data quality score: four dimensions of up to 25 points each.

Scores have one decimal place and are computed from counts without floating-point arithmetic.
"""

from __future__ import annotations

from prepspark.functions.rounding import ratio_sql

MAX_SCORE = 25
SCORE_TYPE = "DECIMAL(4,1)"
# Points deducted if all of a table's columns are unencoded strings, or all are unscaled numbers.
TEXT_PENALTY = 8
NUMERIC_PENALTY = 4
# Points by maximum imbalance ratio, and the fallback for higher ratios.
BALANCE_POINTS = {1.5: 25, 2: 18, 3: 12}
MIN_BALANCE_POINTS = 6
# Minimum total score for each grade. Anything lower is "Poor".
GRADE_THRESHOLDS = {"Excellent": 90, "Good": 75, "Fair": 60}


def defect_rate_score(defect_count: str, total_count: str) -> str:
    """Scale the maximum score by (1 - defect rate), floored at 0. A zero or null total gets the maximum score."""
    score = ratio_sql(
        f"{MAX_SCORE}L * greatest({total_count} - {defect_count}, 0)", total_count, 1
    )
    return _cast_score(f"coalesce({score}, {MAX_SCORE})")


def readiness_score(
    text_count: str, numeric_count: str, scaled_count: str = "0"
) -> str:
    column_count = f"({text_count} + {numeric_count} + {scaled_count})"
    points = f"{MAX_SCORE} * {column_count} - {TEXT_PENALTY} * {text_count} - {NUMERIC_PENALTY} * {numeric_count}"
    return _cast_score(f"coalesce({ratio_sql(points, column_count, 1)}, {MAX_SCORE})")


def balance_score(imbalance_ratio: str) -> str:
    """Score class balance. A null ratio, as for a table without classes, gets the maximum score."""
    cases = " ".join(
        f"WHEN coalesce({imbalance_ratio}, 1) <= {limit} THEN {p}"
        for limit, p in BALANCE_POINTS.items()
    )
    return _cast_score(f"CASE {cases} ELSE {MIN_BALANCE_POINTS} END")


def apply_bonus(score: str, bonus: int) -> str:
    return _cast_score(f"least({score} + {bonus}, {MAX_SCORE})")


def apply_score_floor(score: str, min_score: int) -> str:
    return _cast_score(f"greatest({score}, {min_score})")


def total(*scores: str) -> str:
    return _cast_score(" + ".join(scores))


def grade(total_score: str) -> str:
    cases = " ".join(
        f"WHEN {total_score} >= {min_score} THEN '{name}'"
        for name, min_score in GRADE_THRESHOLDS.items()
    )
    return f"CASE {cases} ELSE 'Poor' END"


def _cast_score(points: str) -> str:
    return f"CAST({points} AS {SCORE_TYPE})"
