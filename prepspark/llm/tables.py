"""Helpers for the intermediate tables used by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from prepspark.settings import BROADCAST_BYTES
from prepspark.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared directory and let Spark clean up its shuffle files, which are not read again."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame, row_bytes_expr: str = "64") -> DataFrame:
    """Broadcast a materialized table if it fits within the session's broadcast threshold.

    `row_bytes_expr` is a SQL expression for the size of a row in bytes.
    """
    total_bytes = df.agg(F.sum(expr(row_bytes_expr))).first()[0] or 0
    return broadcast(df) if total_bytes <= BROADCAST_BYTES.of(df.sparkSession) else df


def temp_column_name(prefix: str) -> str:
    """Generate a unique column name that won't collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex}"
