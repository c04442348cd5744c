"""Deterministic pseudo-random values, computed by hashing a seed and a row's key columns.

Unlike `rand`, a hash gives the same value regardless of partitioning, row order or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftright, shiftrightunsigned, xxhash64

from prepspark.functions.sql import column

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *key_cols: str) -> Column:
    """Return 63 random bits. Different salts give independent values."""
    return shiftrightunsigned(
        xxhash64(lit(f"{seed}:{salt}"), *map(column, key_cols)), 1
    )


def random_index(size: Column, seed: int, salt: str, *key_cols: str) -> Column:
    """Return a uniform integer in [0, `size`)."""
    return pmod(random_bits(seed, salt, *key_cols), size)


def random_fraction(seed: int, salt: str, *key_cols: str) -> Column:
    """Return a uniform double in [0, 1)."""
    return shiftright(random_bits(seed, salt, *key_cols), 10) / float(2**53)
