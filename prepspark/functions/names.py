"""Helpers for column names derived from data."""

from __future__ import annotations

import re
from collections.abc import Iterable

from prepspark.functions.sql import VARIABLE_START

_IDENTIFIER = re.compile(r"(?i:(?:.*[_ ])?id|.*key)|.*[a-z](?:Id|ID)", re.DOTALL)
# Common words that end in "key" but don't indicate a key column.
_NON_KEY_WORDS = ("donkey", "hockey", "jockey", "monkey", "turkey", "whiskey")


def deduplicate_names(
    requested: Iterable[str], existing: Iterable[str] = ()
) -> list[str]:
    """Make the requested names unique by appending `_2`, `_3` and so on when they collide.

    Column names are case-insensitive in Spark and most file formats, so `port_A` and `port_a` collide.
    `${` is rewritten as `$ {` to prevent Spark's variable substitution.
    """
    used = {name.lower() for name in existing}
    names = []
    for name in (raw_name.replace(VARIABLE_START, "$ {") for raw_name in requested):
        candidate, suffix = name, 1
        while candidate.lower() in used:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used.add(candidate.lower())
        names.append(candidate)
    return names


def looks_like_identifier(name: str) -> bool:
    """Return True for names such as `id`, `station_id`, `OrderId` and `o_custkey`, but not for `humid`."""
    return _IDENTIFIER.fullmatch(name) is not None and not name.lower().endswith(
        _NON_KEY_WORDS
    )
