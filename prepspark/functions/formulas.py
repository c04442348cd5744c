"""SQL expression builders for the preprocessing strategies.

Arguments are also SQL expressions: literals when a single table was fitted, and columns when
values are fitted per upload or batch.
"""

from __future__ import annotations

# IQR multiplier for Tukey's fences, and the number of decimal places that bounds are rounded to.
IQR_MULTIPLIER = 1.5
BOUND_DIGITS = 4
# Values within this tolerance of a fence or bin edge are treated as equal to it.
TOLERANCE = 1e-9
# Round fences to this scale first to remove floating-point noise, so that exact ties always round away from zero.
NOISE_DIGITS = 9


def fences(q1: str, q3: str) -> tuple[str, str]:
    """Return Tukey's fences, 1.5 interquartile ranges beyond the quartiles."""
    margin = f"{IQR_MULTIPLIER}D * ({q3} - {q1})"
    return f"({q1} - {margin})", f"({q3} + {margin})"


def bounds(q1: str, q3: str) -> tuple[str, str]:
    """Return the rounded fences, which are the bounds that get reported and applied."""
    lower, upper = (
        f"round(round({fence}, {NOISE_DIGITS}), {BOUND_DIGITS})"
        for fence in fences(q1, q3)
    )
    return lower, upper


def is_out_of_bounds(x: str, lower: str, upper: str) -> str:
    return f"({x} < {lower} OR {x} > {upper})"


def is_outlier(x: str, q1: str, q3: str) -> str:
    lower, upper = fences(q1, q3)
    return is_out_of_bounds(x, f"{lower} - {TOLERANCE}D", f"{upper} + {TOLERANCE}D")


def clip(x: str, lower: str, upper: str) -> str:
    """Clip to the bounds. Unlike `least` and `greatest`, this preserves nulls."""
    return f"CASE WHEN {x} < {lower} THEN {lower} WHEN {x} > {upper} THEN {upper} ELSE {x} END"


def rescale(x: str, centre: str, scale: str) -> str:
    """Subtract `centre` and divide by `scale`, or by 1 if `scale` is zero."""
    return f"({x} - {centre}) / IF({scale} = 0, 1D, {scale})"


def log_transform(x: str, minimum: str) -> str:
    """Take the natural logarithm, first shifting the column to start at 1 if its minimum is zero or negative."""
    return f"ln(IF({minimum} > 0, {x}, {x} - {minimum} + 1))"


def mean(x: str) -> str:
    """Build a mean aggregate that is numerically stable for large values with low variance.

    The high 24 bits of each value sum without precision loss, and the residuals are too small to add much
    error. The result is clipped to [min, max], so a constant column returns exactly its value.
    """
    high_part = f"IF(abs({x}) < 1e38D, double(float({x})), {x})"
    return clip(
        f"(avg({high_part}) + avg({x} - {high_part}))", f"min({x})", f"max({x})"
    )


def skewness(x: str) -> str:
    """Build a bias-corrected skewness (G1) aggregate: null for fewer than three values, 0 for a constant column."""
    n = f"double(count({x}))"
    return f"""CASE
        WHEN {n} < 3 THEN NULL
        WHEN min({x}) = max({x}) THEN 0D
        ELSE skewness({x}) * sqrt({n} * ({n} - 1)) / ({n} - 2)
    END"""
