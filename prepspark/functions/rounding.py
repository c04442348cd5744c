"""Half-up rounding (ties away from zero) for both fitted values and columns."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Context, Decimal

# Enough precision for the largest double.
_HIGH_PRECISION_CONTEXT = Context(prec=400, rounding=ROUND_HALF_UP)


def round_half_up(value: float | None, digits: int = 4) -> float | None:
    """Round half up to match Spark's `round`. Python's built-in `round` rounds half to even."""
    if value is None or not math.isfinite(value):
        return value
    return (
        float(
            _HIGH_PRECISION_CONTEXT.quantize(
                Decimal(repr(float(value))), Decimal(1).scaleb(-digits)
            )
        )
        + 0.0
    )


def ratio(numerator: int, denominator: int, digits: int) -> float | None:
    """Divide two counts and round half up, using integer arithmetic so that exact ties round correctly."""
    if not denominator:
        return None
    return (2 * numerator * 10**digits + denominator) // (2 * denominator) / 10**digits


def percent(count: int, total: int) -> float | None:
    return ratio(100 * count, total, 2)


def ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """Build the SQL equivalent of `ratio` for two non-negative expressions. The result is a decimal."""
    scale = 10**digits
    unscaled = f"(CAST({numerator} AS DECIMAL(28)) * {2 * scale} + {denominator}) DIV nullif(2 * ({denominator}), 0)"
    return f"CAST(CAST({unscaled} AS DECIMAL(20)) / {scale} AS DECIMAL(18, {digits}))"
