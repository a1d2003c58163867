"""Exact quantiles of integer values, such as durations in seconds, computed from histograms.

Only the histogram is sorted, and it has one row per distinct value regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, count, expr, floor, lit, when

from lastleg.operators.sequence import running_sum, scan_in_slices

_VALUES_PER_SLICE = 100_000


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the `frequency` of each value in each group."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))


def with_quantiles(
    counts: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Add percentile columns to a histogram: the smallest value with at least that share of the group at or below it."""
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(value_col)
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = counts.withColumns(
        {
            "_below": F.sum("frequency").over(cumulative_window),
            "_all": F.sum("frequency").over(unbounded_window),
        }
    )
    quantiles = {
        name: F.min(
            when(col("_below") * 100 >= col("_all") * percentile, col(value_col))
        ).over(group_window)
        for name, percentile in percentiles.items()
    }
    return cumulative_counts.withColumns(quantiles).drop("_below", "_all")


def with_tiers(df: DataFrame, num_tiers: int, **values: Column) -> DataFrame:
    """Add a quantile tier column for each value: 1 + floor(`num_tiers` * fraction of all rows with a lower value).

    Only each tier's minimum value is collected to the driver, which avoids a join back to the input.
    """
    unpivoted = df.select(
        [value.alias(name) for name, value in values.items()]
    ).unpivot([], None, "name", "value")
    counts = histogram(unpivoted, ["name"], "value")
    slice_by = floor(col("value") / _VALUES_PER_SLICE)
    cumulative_counts = scan_in_slices(
        counts, ["name"], ["value"], slice_by, up_to=running_sum(col("frequency"))
    )
    tier = expr(f"int(1 + {num_tiers} * (up_to - frequency) div {max(df.count(), 1)})")
    tier_exprs = {name: [lit(1)] for name in values}
    for name, tier_number, lower_bound in (
        cumulative_counts.groupBy("name", tier).min("value").collect()
    ):
        tier_exprs[name].append(when(values[name] >= lower_bound, tier_number))
    return df.withColumns(
        {name: array_max(array(*exprs)) for name, exprs in tier_exprs.items()}
    )
