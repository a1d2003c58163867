"""Building blocks for multi-step Spark jobs."""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
    transform,
    when,
)

from lastleg.session import default_settings
from lastleg.sources.scratch import create_scratch_folder, scratch_scope

LOW_FOOTPRINT_CONFIG = {
    # Upstream shuffle files are never read again once a result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and the Python worker hold an Arrow batch off-heap, and workers are reused across steps.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# A task buffers an entire Parquet row group on the heap when reading or writing it.
_ROW_GROUP_BYTES = 32 * 2**20


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared checkpoint directory and release its upstream shuffle files."""
    return run_and_checkpoint(df.sparkSession, lambda: df)


def run_and_checkpoint(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of `build_df` and delete any intermediate checkpoints it created."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope():
        df = build_df()
        with default_settings(spark, LOW_FOOTPRINT_CONFIG):
            df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of the integer column `value`, ordered by `order_by`.

    Range partitions are summed in parallel, and only one total per partition is collected to the driver. The input is
    read twice, so checkpoint it first if it is expensive to compute.
    """
    ranged_df = _checkpoint_range_partitions(df, order_by)
    totals = dict(ranged_df.groupBy("_range").agg(F.sum(value)).collect())
    offsets = list(
        accumulate(
            (totals.get(range_id, 0) for range_id in range(max(totals, default=0))),
            initial=0,
        )
    )
    preceding = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = constant(offsets, "array<long>")[col("_range")] + coalesce(
        F.sum(value).over(preceding), lit(0)
    )
    return (
        ranged_df.repartitionById(len(offsets), "_range")
        .withColumn(output_col, prefix_sum)
        .drop("_range")
    )


def rank_within_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, spreading large groups across parallel tasks.

    Only groups that cross a range partition boundary need an offset, so just one row per partition is collected.
    """
    ranged_df = _checkpoint_range_partitions(df, [group_col, *order_by])
    counts_df = (
        ranged_df.groupBy("_range", group_col)
        .count()
        .select("_range", struct(group_col, "count").alias("run"))
    )
    boundaries = sorted(
        counts_df.groupBy("_range").agg(F.min("run"), F.max("run")).collect()
    )
    offsets = [0] * (boundaries[-1][0] + 1 if boundaries else 1)
    prev_group = None
    prev_count = 0
    for range_id, (first_group, _), (last_group, last_count) in boundaries:
        offsets[range_id] = prev_count if first_group == prev_group else 0
        prev_group = last_group
        prev_count = last_count + (
            offsets[range_id] if first_group == last_group else 0
        )
    window = Window.partitionBy("_range")
    row_num = row_number().over(window.orderBy(group_col, *order_by))
    group_start = rank().over(window.orderBy(group_col))
    offset = when(
        group_start == 1, constant(offsets, "array<long>")[col("_range")]
    ).otherwise(0)
    return (
        ranged_df.repartitionById(len(offsets), "_range")
        .withColumn(output_col, offset + row_num - group_start)
        .drop("_range")
    )


def _checkpoint_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM as a single JSON string."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for reuse in `body`. Spark has no subexpression elimination inside array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def sql_let(body: str, /, **bindings: str) -> str:
    """Build the SQL equivalent of `let`. Each binding is available by name in later bindings and in `body`."""
    for name, value in reversed(bindings.items()):
        body = (
            f"aggregate(array(), {value}, (_value, _none) -> _value, {name} -> {body})"
        )
    return body
