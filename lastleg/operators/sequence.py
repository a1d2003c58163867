"""Running aggregates and lag/lead per key, without sorting a hot key in a single task.

A hot key's rows are split into contiguous slices. Each slice is aggregated to one row, a window over those rows
computes the values carried into each slice from the others, and those values are added as boundary rows at both ends
of the slice. A regular window over each slice then gives the same result as a window over the whole key.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from lastleg.functions.clock import epoch_seconds
from lastleg.operators.hot_keys import HotKeys
from lastleg.settings import HOT_KEY_ROWS
from lastleg.sources.scratch import materialize

_SLICE = "_slice"
_SIDE = "_side"
_MAX_SLICES = 50_000


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated slice by slice.

    `along_rows` is the row-level window function. `of_slice` aggregates a slice, given the value column and the sort
    key. `along_slices` computes each slice's boundary value from those aggregates.
    """

    value: Column
    along_rows: Callable[[str, WindowSpec], Column]
    of_slice: Callable[[str, Column], Column]
    along_slices: Callable[[str, WindowSpec], Column]


WindowMeasures = dict[str, WindowMeasure]


def _running_measure(
    value: Column, aggregate: Callable[[str], Column]
) -> WindowMeasure:
    return WindowMeasure(
        value,
        along_rows=lambda name, window: aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        of_slice=lambda name, sort_key: aggregate(name),
        along_slices=lambda name, window: aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )


def _offset_measure(
    value: Column,
    offset_fn: Callable[[str], Column],
    slice_aggregate: Callable[[str, Column], Column],
) -> WindowMeasure:
    def apply_offset(name: str, window: WindowSpec) -> Column:
        return offset_fn(name).over(window)

    return WindowMeasure(
        value,
        along_rows=apply_offset,
        of_slice=slice_aggregate,
        along_slices=apply_offset,
    )


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum of an integer column, including the current row."""
    return _running_measure(value.cast("long"), F.sum)


def running_min(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative minimum, including the current row."""
    return _running_measure(value, F.min)


def running_max(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative maximum, including the current row."""
    return _running_measure(value, F.max)


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number."""
    return running_sum(lit(1))


def previous(name: str) -> WindowMeasure:
    """Return a measure for the column's value in the previous row (lag)."""
    return _offset_measure(col(name), lag, max_by)


def next_value(name: str) -> WindowMeasure:
    """Return a measure for the column's value in the next row (lead)."""
    return _offset_measure(col(name), lead, min_by)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot: HotKeys,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window measures partitioned by `keys` and sorted by `order`, ascending with nulls first.

    `hot` describes one of the key columns. Ordinary keys use a single window; hot keys are split into equal slices.
    """
    return hot.route(
        rows,
        ordinary=lambda df: _apply_window(
            _with_measure_inputs(df, measures), keys, order, measures
        ),
        hot=lambda df: scan_balanced(df, keys, order, **measures),
    )


def scan_balanced(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Like `scan`, but treat every key as hot. With no keys, the window spans all rows."""
    # The row id lets a partition boundary fall between identical rows. Both the ids and the slice assignments
    # are materialized before use, since they are nondeterministic and could change on a task retry.
    rows_with_id = materialize(rows.withColumn("_tag", monotonically_increasing_id()))
    num_slices = min(
        math.ceil(rows_with_id.count() / HOT_KEY_ROWS.get(rows.sparkSession)),
        _MAX_SLICES,
    )
    if num_slices <= 1:
        return _apply_window(
            _with_measure_inputs(rows_with_id.drop("_tag"), measures),
            keys,
            order,
            measures,
        )
    partitioned = rows_with_id.repartitionByRange(
        num_slices, *keys, *order, "_tag"
    ).withColumn(_SLICE, spark_partition_id())
    padded = _pad_slices(materialize(partitioned.drop("_tag")), keys, order, measures)
    return _apply_slice_windows(
        padded.repartitionById(num_slices, _SLICE), keys, order, measures
    )


def scan_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    **measures: WindowMeasure,
) -> DataFrame:
    """Like `scan`, but slice by an explicit expression, such as the day in a table with one row per second.

    `slice_by` must be monotonically non-decreasing in the sort order.
    """
    return _apply_slice_windows(
        _pad_slices(rows.withColumn(_SLICE, slice_by), keys, order, measures),
        keys,
        order,
        measures,
    )


def _pad_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], measures: WindowMeasures
) -> DataFrame:
    """Add a boundary row before and after each slice, holding the values carried in from other slices."""
    rows = _with_measure_inputs(rows, measures)
    slice_aggregates = rows.groupBy(*keys, _SLICE).agg(
        *(
            measure.of_slice(name, struct(*order)).alias(name)
            for name, measure in measures.items()
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    boundary_values = slice_aggregates.withColumns(
        {
            name: measure.along_slices(name, slice_window)
            for name, measure in measures.items()
        }
    )
    boundary_rows = boundary_values.withColumn(_SIDE, explode(lit([-1, 1])))
    return rows.withColumn(_SIDE, lit(0)).unionByName(
        boundary_rows, allowMissingColumns=True
    )


def _apply_slice_windows(
    padded: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: WindowMeasures,
) -> DataFrame:
    windowed = _apply_window(padded, [*keys, _SLICE], [_SIDE, *order], measures)
    return windowed.filter(col(_SIDE) == 0).drop(_SLICE, _SIDE)


def _with_measure_inputs(rows: DataFrame, measures: WindowMeasures) -> DataFrame:
    return rows.withColumns({name: measure.value for name, measure in measures.items()})


def _apply_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], measures: WindowMeasures
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: measure.along_rows(name, window) for name, measure in measures.items()}
    )


def deduplicate(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Drop duplicate rows. The `order` columns must be non-null and, with `keys`, determine all other columns.

    Ordinary keys are deduplicated by comparing adjacent rows, so a subsequent `scan` reuses the shuffle and sort.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    is_duplicate = reduce(
        and_, (lag(name).over(window).eqNullSafe(col(name)) for name in order)
    )
    return hot.route(
        rows,
        ordinary=lambda df: df.withColumn("_is_repeat", is_duplicate)
        .filter("NOT _is_repeat")
        .drop("_is_repeat"),
        hot=lambda df: df.distinct(),
    )


def with_next_time(
    rows: DataFrame,
    start_col: str,
    lookup: DataFrame,
    time_col: str,
    keys: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Forward as-of join: add to each row the earliest `lookup[time_col]` with matching keys at or after `start_col`.

    The two inputs are unioned and scanned in reverse time order, which avoids join fan-out.
    """
    combined = rows.withColumns(
        {"_age": -epoch_seconds(start_col), "_is_row": lit(True)}
    ).unionByName(
        lookup.select(
            *keys,
            time_col,
            (-epoch_seconds(time_col)).alias("_age"),
            lit(False).alias("_is_row"),
        ),
        allowMissingColumns=True,
    )
    windowed = scan(
        combined,
        keys,
        ["_age", "_is_row"],
        hot,
        **{time_col: running_min(col(time_col))},
    )
    return windowed.filter("_is_row").drop("_age", "_is_row")
