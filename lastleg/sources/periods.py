"""Partition pruning for key lookups in tables partitioned by day or month."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, floor, lit

from lastleg.functions.clock import DAY, day_of
from lastleg.sources.table import Table

PERIOD = "period"

# Partitions to read: explicit periods, an expression that derives them from the keys, or None for all.
Periods = Collection[int] | Column | None


def day_period(timestamp: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer, or 0 for a null timestamp."""
    day = day_of(timestamp)
    return coalesce(F.year(day) * 10_000 + F.month(day) * 100 + F.day(day), lit(0))


def month_period() -> Column:
    """Return `year_of_order` and `month_of_order` as a yyyyMM integer, or 0 if either is null."""
    return coalesce(col("year_of_order") * 100 + col("month_of_order"), lit(0))


def in_months(time_col: str, months: Collection[int]) -> Column:
    """Check whether a timestamp is in any given `month_period`, using range predicates to allow file skipping."""

    def month_start_sql(year: int, month: int) -> str:
        return f"make_timestamp_ntz({year + (month - 1) // 12}, {(month - 1) % 12 + 1}, 1, 0, 0, 0)"

    year_months = [divmod(period, 100) for period in sorted(months) if period]
    predicates = [
        f"{time_col} >= {month_start_sql(year, month)} AND {time_col} < {month_start_sql(year, month + 1)}"
        for year, month in year_months
    ]
    return expr(
        " OR ".join([*predicates, f"{time_col} IS NULL" if 0 in months else "false"])
    )


def slot_period(slot: Column, slot_seconds: int) -> Column:
    """Return the day on which a time slot starts, in days since the Unix epoch."""
    return floor(slot * slot_seconds / DAY).cast("int")


def days_to_months(days: Collection[int] | None) -> set[int] | None:
    return None if days is None else {day // 100 for day in days}


def read_pruned(table: Table, keys: DataFrame, periods: Periods) -> DataFrame:
    """Read the rows that may match `keys`, pruned by period and by the keys' range on the first sort column.

    Both filters are pushed down as literals, so Spark skips other partitions and other pages of the sorted files.
    """
    leading_key = col(table.key[0])
    is_derived = isinstance(periods, Column)
    agg_exprs = (
        F.min(leading_key),
        F.max(leading_key),
        collect_set(periods if is_derived else lit(0)),
    )
    min_key, max_key, derived_periods = keys.agg(*agg_exprs).first()
    df = table.read(
        (derived_periods if is_derived else periods) if table.partition_by else None
    )
    return df.filter(leading_key.between(min_key, max_key) | leading_key.isNull())
