"""Spark tuning settings for this library. They affect execution plans but never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the session config."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Row count above which a key is treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.lastleg.hotKeyRows", 100_000)

# Maximum size of a join side to broadcast, measured before the join.
BROADCAST_BYTES = Setting("spark.lastleg.broadcastBytes", 64 * 2**20)

# Maximum input split size per task when reading event files.
SPLIT_BYTES = Setting("spark.lastleg.splitBytes", 16 * 2**20)

# Approximate maximum number of edges per graph block. Each block is processed by one task.
BLOCK_LINKS = Setting("spark.lastleg.blockLinks", 1_000_000)

# Maximum input size per micro-batch, so that a stream checkpoints while working through a large backlog.
BATCH_BYTES = Setting("spark.lastleg.batchBytes", 256 * 2**30)
