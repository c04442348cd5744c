"""Size thresholds that select execution strategies without affecting results.

Each can be overridden by setting its key in the Spark session configuration.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class LimitSetting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a key with more rows than this is split across tasks in joins, windows and quantiles.
HOT_KEY_ROWS = LimitSetting("spark.prepspark.hotKeyRows", 50_000)
# Number of hottest keys (or one per shuffle partition) to broadcast for skew handling. The rest are joined.
TRACKED_HOT_KEYS = LimitSetting("spark.prepspark.trackedHotKeys", 4096)
# Maximum measured size of a broadcast lookup table. Larger tables use a shuffle join.
BROADCAST_BYTES = LimitSetting("spark.prepspark.broadcastBytes", 32 * 2**20)
# Maximum number of histogram buckets collected per pass of the exact quantile search.
QUANTILE_BUCKETS = LimitSetting("spark.prepspark.quantileBuckets", 2**19)
# Target size of a nearest-neighbour search cell, in rows and in bytes of vector data.
NEIGHBOUR_CELL_ROWS = LimitSetting("spark.prepspark.neighbourCellRows", 2**16)
NEIGHBOUR_CELL_BYTES = LimitSetting("spark.prepspark.neighbourCellBytes", 32 * 2**20)
# Maximum bytes of input files per micro-batch, so that a backlog is processed incrementally.
TRIGGER_BYTES = LimitSetting("spark.prepspark.triggerBytes", 8 * 2**30)
