"""Read events in input splits small enough for a task to sort or aggregate in memory.

Events compress about 10x, so Spark's default 128 MB split holds ten million of them. Grouping by order keeps the
whole split in memory, which uses over a gigabyte or spills to disk.
"""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from lastleg.session import default_settings
from lastleg.settings import SPLIT_BYTES
from lastleg.sources.files import get_input_bytes
from lastleg.sources.scratch import materialize
from lastleg.sources.table import create_empty_df

_ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

# Shuffle data can be larger than the source Parquet files.
_PARTITIONS_PER_SPLIT = 2
# Up to this many splits per shuffle partition, a task reads about as much as AQE would coalesce for it anyway.
_SPLITS_PER_PARTITION = 4


def read_in_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read files with `read_fn`, limiting each task to `SPLIT_BYTES` of input or a single row group.

    Split size is configured on the session that opens the files, so they are opened in a copy of the caller's session.
    The caller's session keeps its own settings and runs all downstream transformations.
    """
    settings = spark.conf.getAll | {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES.get(spark))
    }
    df = read_fn(_create_session_with_settings(spark, frozenset(settings.items())))
    return create_empty_df(spark, df.schema).union(df)


def small_shuffle_reads(df: DataFrame) -> AbstractContextManager[None]:
    """Limit shuffle reads to about `SPLIT_BYTES` per task inside the block, regardless of the input size of `df`.

    Spark's default 64 MB holds a million orders, which need half a gigabyte to sort and count. AQE coalesces the
    partitions of an aggregation but never splits them, so the initial count is scaled to the input size. An advisory
    size or initial partition count already set on the session takes precedence. The settings are session-wide, so
    concurrent jobs must share one enclosing block.
    """
    spark = df.sparkSession
    settings = {_ADVISORY_SIZE_SETTING: str(SPLIT_BYTES.get(spark))}
    if not _has_initial_partitions(spark):
        settings[_INITIAL_PARTITIONS_SETTING] = str(
            max(
                _get_shuffle_partitions(spark),
                _PARTITIONS_PER_SPLIT * _estimate_split_count(df),
            )
        )
    return default_settings(spark, settings)


def with_enough_partitions(
    events: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate_fn` to the events. The result is lazy unless the session has too few shuffle partitions.

    In that case it is materialized under `small_shuffle_reads`, since a lazy result would use its consumer's settings.
    """
    spark = events.sparkSession
    if events.isStreaming or _has_initial_partitions(spark):
        return aggregate_fn(events)
    if _estimate_split_count(events) <= _SPLITS_PER_PARTITION * _get_shuffle_partitions(
        spark
    ):
        return aggregate_fn(events)
    with small_shuffle_reads(events):
        return materialize(aggregate_fn(events))


def _estimate_split_count(df: DataFrame) -> int:
    return math.ceil(get_input_bytes(df) / SPLIT_BYTES.get(df.sparkSession))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _has_initial_partitions(spark: SparkSession) -> bool:
    return spark.conf.get(_INITIAL_PARTITIONS_SETTING, None) is not None


@lru_cache(maxsize=8)
def _create_session_with_settings(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
