"""Operators on half-open time intervals: rows with an inclusive `start` and an exclusive `end`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from lastleg.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    day_of,
    start_of_day,
    seconds_between,
    time_bucket,
)
from lastleg.operators.joins import join_salted
from lastleg.sources.scratch import materialize

# Intervals are joined on time bins of about their own length. Narrow bins reduce non-overlapping candidate
# pairs, and wide bins avoid exploding an interval left open for months into thousands of rows.
_NARROW_BIN_SECONDS = 15 * MINUTE
_WIDE_BIN_SECONDS = DAY
_LONG_PERIOD_SECONDS = 12 * HOUR


def split_by_day(intervals: DataFrame) -> DataFrame:
    """Split positive-length intervals at each midnight and add the `day` of each resulting row."""
    days = sequence(day_of("start"), day_of(add_seconds("end", -1)))
    return intervals.withColumn("day", explode(days)).withColumns(
        {
            "start": greatest("start", start_of_day(col("day"))),
            "end": least("end", start_of_day(date_add("day", 1))),
        }
    )


def overlapping_pairs(intervals: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return overlapping interval pairs per key: the `earlier` and `later` IDs and the overlap's `start` and `end`.

    Two intervals overlap when one starts inside the other, so each start is joined only to the intervals that
    cover its time bin. This finds every pair once and keeps the cost roughly proportional to the output size.
    """
    intervals = materialize(intervals)
    width = when(
        seconds_between("start", "end") > _LONG_PERIOD_SECONDS, _WIDE_BIN_SECONDS
    ).otherwise(_NARROW_BIN_SECONDS)
    first_bin, last_bin = (
        time_bucket(ts, col("width")) for ts in ("start", add_seconds("end", -1))
    )
    covered_bins = intervals.withColumn("width", width).select(
        key,
        "width",
        explode(sequence(first_bin, last_bin)).alias("slot"),
        struct("start", id_col, "end").alias("earlier"),
    )
    start_bins = intervals.withColumn(
        "width", explode(lit([_NARROW_BIN_SECONDS, _WIDE_BIN_SECONDS]))
    ).select(
        key,
        "width",
        first_bin.alias("slot"),
        struct("start", id_col, "end").alias("later"),
    )
    earlier, later = col("earlier"), col("later")
    return (
        join_salted(start_bins, covered_bins, [key, "width", "slot"])
        .filter((earlier < later) & (later["start"] < earlier["end"]))
        .select(
            key,
            earlier[id_col].alias("earlier"),
            later[id_col].alias("later"),
            later["start"].alias("start"),
            least(earlier["end"], later["end"]).alias("end"),
        )
    )
