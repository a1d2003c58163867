"""Approximate aggregates from mergeable sketches, whose size does not grow with the log."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    when,
)

from lastleg.functions.clock import day_of, month_start
from lastleg.functions.text import blank_to_null
from lastleg.operators.events import requestor_events
from lastleg.operators.stages import STAGES, stage_times
from lastleg.sources.scratch import materialize

# HyperLogLog sketches with 2**13 buckets take about 4 KB and have a standard error of 1.2%.
_SKETCH_BITS = 13
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch undercounts by at most factor * row count / capacity.
_ITEM_ERROR_FACTOR = 3.5

_REACH_COLUMNS = {
    "order_count": "order_id",
    "requestors": "requestor_id",
    "partners": "partner_id",
}
_ACTIVE_WINDOW_DAYS = (1, 7, 28)


def reach_sketches(events: DataFrame) -> DataFrame:
    """Return the exact event count and HLL sketches of orders, requestors and partners per PIN and month."""
    return (
        events.dropna(subset=["pin_code", "event_ts"])
        .groupBy("pin_code", month_start("event_ts").alias("event_month"))
        .agg(
            count("*").alias("event_rows"),
            *(
                hll_sketch_agg(blank_to_null(id_col), _SKETCH_BITS).alias(
                    f"{id_col}_sketch"
                )
                for id_col in _REACH_COLUMNS.values()
            ),
        )
    )


def reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per PIN and month, per PIN, per month and overall. Null keys mark totals."""
    return sketches.cube("pin_code", "event_month").agg(
        F.sum("event_rows").alias("event_rows"),
        *(
            _estimate_distinct(col(f"{id_col}_sketch")).alias(name)
            for name, id_col in _REACH_COLUMNS.items()
        ),
    )


def _estimate_distinct(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches, allowDifferentLgConfigK=True))


def active_requestors(events: DataFrame) -> DataFrame:
    """Estimate distinct active requestors over the rolling 1-, 7- and 28-day windows ending on each day."""
    daily_sketches = materialize(
        requestor_events(events)
        .filter(col("event_ts").isNotNull())
        .groupBy(day_of("event_ts").alias("day"))
        .agg(hll_sketch_agg("requestor_id", _SKETCH_BITS).alias("sketch"))
    )
    calendar = daily_sketches.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    window_sketches = daily_sketches.select(
        "sketch",
        posexplode(
            sequence("day", date_add("day", max(_ACTIVE_WINDOW_DAYS) - 1))
        ).alias("age", "activity_day"),
    )
    estimates = window_sketches.groupBy("activity_day").agg(
        *(
            _estimate_distinct(when(col("age") < days, col("sketch"))).alias(
                f"active_{days}d"
            )
            for days in _ACTIVE_WINDOW_DAYS
        )
    )
    return (
        calendar.select(explode("days").alias("activity_day"))
        .join(estimates, "activity_day", "left")
        .fillna(0)
    )


def stage_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the fleet-wide p50, p90 and p99 duration of each stage per month."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "seconds", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    return (
        stage_times(events, *STAGES)
        .groupBy(month_start("pending_at").alias("order_month"), "stage_type")
        .agg(
            count("*").alias("stage_count"),
            *(
                quantiles[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def heavy_hitters(
    df: DataFrame, columns: list[str], min_share: float = 0.01
) -> DataFrame:
    """Find, in one pass, every value in at least `min_share` of a column's rows, and none below half that share."""
    margin = min_share / 4
    capacity = math.ceil(2 * _ITEM_ERROR_FACTOR / margin)
    k = math.ceil(2 / min_share)
    top_k_structs = [
        struct(
            lit(name).alias("column_name"),
            call_function(
                "approx_top_k", col(name).cast("string"), lit(k), lit(capacity)
            ).alias("top"),
        )
        for name in columns
    ]
    return (
        df.agg(count("*").alias("all_rows"), array(*top_k_structs).alias("tops"))
        .select("all_rows", inline("tops"))
        .select(
            "all_rows", "column_name", inline("top").alias("key_value", "event_rows")
        )
        .filter(
            col("key_value").isNotNull()
            & (col("event_rows") >= (min_share - margin) * col("all_rows"))
        )
        .drop("all_rows")
    )
