"""Requestor behavior reports: order locations, order frequency and retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    inline,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from lastleg.functions.clock import (
    DAY,
    HOUR,
    add_seconds,
    epoch_seconds,
    day_of,
    month_start,
    seconds_between,
)
from lastleg.functions.status import has_status, event_time_if_status
from lastleg.functions.text import is_not_blank
from lastleg.operators.events import find_hot_requestors, with_status
from lastleg.operators.joins import broadcast_if_small
from lastleg.operators.orders import ORDER_KEY, placed_orders, requestor_orders
from lastleg.operators.quantiles import with_tiers
from lastleg.operators.requestor_summary import most_frequent
from lastleg.operators.sequence import running_max, running_sum, scan, with_next_time
from lastleg.schema import FINAL_STATUSES, Status
from lastleg.sources.scratch import materialize


def failure_hotspots(events: DataFrame, min_failures: int = 2) -> DataFrame:
    """Return the (requestor, PIN) pairs with repeated failed deliveries.

    Failures across many partners, with a low failure rate for other requestors in the PIN, suggest an address problem.
    """
    orders = materialize(
        requestor_orders(events).select(*ORDER_KEY, "pin_code", "is_failed").dropna()
    )
    address_key = ["requestor_id", "pin_code"]
    address_totals = orders.groupBy(*address_key).agg(
        count("*").alias("order_count"), F.sum("is_failed").alias("failed_orders")
    )
    pin_totals = orders.groupBy("pin_code").agg(
        count("*").alias("pin_orders"), F.sum("is_failed").alias("pin_failed")
    )
    failures = with_status(events).filter(
        has_status(Status.DeliveryFailed) & is_not_blank("partner_id")
    )
    partner_counts = (
        failures.select(*ORDER_KEY, "partner_id")
        .distinct()
        .join(orders.filter(col("is_failed") == 1), list(ORDER_KEY))
        .groupBy(*address_key)
        .agg(count_distinct("partner_id").alias("failing_partners"))
    )
    others_failure_share = try_divide(
        col("pin_failed") - col("failed_orders"), col("pin_orders") - col("order_count")
    )
    return (
        address_totals.filter(col("failed_orders") >= min_failures)
        .join(partner_counts, address_key, "left")
        .join(broadcast_if_small(pin_totals), "pin_code")
        .select(
            *address_totals.columns,
            coalesce("failing_partners", lit(0)).alias("failing_partners"),
            (col("failed_orders") / col("order_count")).alias("failure_share"),
            others_failure_share.alias("others_failure_share"),
        )
    )


def home_area_demand(events: DataFrame) -> DataFrame:
    """Count requestors by month and home (most used) PIN, including how many stayed or moved in that month."""
    home_pins = (
        placed_orders(events)
        .groupBy(
            "requestor_id", month_start("placed_at").alias("order_month"), "pin_code"
        )
        .agg(count("*").alias("order_count"))
        .groupBy("requestor_id", "order_month")
        .agg(
            most_frequent("pin_code").alias("home"),
            F.sum("order_count").alias("all_orders"),
            F.max("order_count").alias("home_orders"),
        )
    )
    requestor_window = Window.partitionBy("requestor_id").orderBy("order_month")
    same_home = when(
        _ordered_last_month(),
        lag("home").over(requestor_window).eqNullSafe(col("home")),
    )
    return (
        home_pins.withColumn("same_home", same_home)
        .groupBy("order_month", col("home").alias("pin_code"))
        .agg(
            count("*").alias("requestors"),
            F.sum("all_orders").alias("order_count"),
            F.sum("home_orders").alias("home_orders"),
            count_if("same_home").alias("stayed"),
            count_if(~col("same_home")).alias("moved_in"),
        )
    )


def _ordered_last_month() -> Column:
    requestor_window = Window.partitionBy("requestor_id").orderBy("order_month")
    return lag("order_month").over(requestor_window) == add_months("order_month", -1)


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly requestor retention by first-order cohort, including months with no activity."""
    active_months = (
        placed_orders(events)
        .select("requestor_id", month_start("placed_at").alias("order_month"))
        .distinct()
    )
    first_month = F.min("order_month").over(Window.partitionBy("requestor_id"))
    cohort_counts = materialize(
        active_months.withColumns(
            {"cohort_month": first_month, "is_back": ~_ordered_last_month()}
        )
        .groupBy("cohort_month", "order_month")
        .agg(
            count("*").alias("active_requestors"),
            count_if("is_back").alias("returned_requestors"),
        )
    )
    last_month = cohort_counts.agg(F.max("order_month")).scalar()
    month_spine = (
        cohort_counts.filter(col("order_month") == col("cohort_month"))
        .withColumn(
            "months", sequence("cohort_month", last_month, expr("INTERVAL 1 MONTH"))
        )
        .select("cohort_month", "active_requestors", posexplode("months"))
        .toDF("cohort_month", "cohort_size", "months_since", "order_month")
    )
    return (
        month_spine.join(cohort_counts, ["cohort_month", "order_month"], "left")
        .fillna(0)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_requestors",
            "returned_requestors",
        )
        .withColumn("retention", col("active_requestors") / col("cohort_size"))
    )


def requestor_habits(events: DataFrame) -> DataFrame:
    """Return each requestor's order count, last order time, cancel and failure rates, and idle days at log end."""
    requestor_stats = materialize(
        placed_orders(events)
        .groupBy("requestor_id")
        .agg(
            count("*").alias("order_count"),
            F.max("placed_at").alias("last_order_at"),
            avg("is_cancelled").alias("cancel_share"),
            avg("is_failed").alias("failure_share"),
        )
    )
    last_day = requestor_stats.agg(F.max(day_of("last_order_at"))).scalar()
    return requestor_stats.withColumn(
        "idle_days", datediff(last_day, day_of("last_order_at"))
    )


def recency_and_frequency(events: DataFrame) -> DataFrame:
    """Score each requestor's recency and frequency by exact quintile (1 to 5). Equal values get the same score."""
    requestor_stats = requestor_habits(events).select(
        "requestor_id", "order_count", "last_order_at", "idle_days"
    )
    return with_tiers(
        requestor_stats,
        5,
        recency_score=epoch_seconds("last_order_at"),
        frequency_score=col("order_count"),
    )


def reorder_after_outcome(events: DataFrame) -> DataFrame:
    """Summarize the time from an order closing to the requestor's next order, by month and outcome."""
    orders = placed_orders(
        events,
        **{
            status.name: F.min(event_time_if_status(status))
            for status in FINAL_STATUSES
        },
    )
    closed_at = least(*(status.name for status in FINAL_STATUSES))
    outcome = coalesce(
        *(when(col(status.name) == closed_at, status.name) for status in FINAL_STATUSES)
    )
    orders = materialize(
        orders.select(
            "requestor_id",
            "placed_at",
            closed_at.alias("closed_at"),
            outcome.alias("outcome"),
        )
    )
    closed_orders = (
        orders.drop("placed_at")
        .dropna()
        .withColumn("free_from", add_seconds("closed_at", 1))
    )
    with_next_order = with_next_time(
        closed_orders,
        "free_from",
        orders,
        "placed_at",
        ["requestor_id"],
        find_hot_requestors(events),
    )
    gap = col("gap_seconds")
    return (
        with_next_order.withColumn(
            "gap_seconds", seconds_between("closed_at", "placed_at")
        )
        .groupBy(month_start("closed_at").alias("close_month"), "outcome")
        .agg(
            count("*").alias("closed_orders"),
            count_if(gap <= HOUR).alias("within_hour"),
            count_if(gap <= 7 * DAY).alias("within_week"),
            count_if(gap.isNull()).alias("no_reorder"),
            (avg(gap) / HOUR).alias("mean_gap_hours"),
        )
    )


def trailing_history(events: DataFrame, lookback_days: int = 30) -> DataFrame:
    """For each order, count the requestor's orders, cancellations and failures in the preceding `lookback_days`.

    Each event adds +1 to a running sum when it occurs and -1 when it leaves the lookback window. A probe row per
    order reads those sums, so the cost per order does not depend on how many other orders are in its window.
    """
    orders = placed_orders(
        events,
        cancelled_at=F.min(event_time_if_status(Status.Cancelled)),
        failed_at=F.min(event_time_if_status(Status.DeliveryFailed)),
    )
    metric_time_cols = {
        "prior_orders": "placed_at",
        "prior_cancelled": "cancelled_at",
        "prior_failed": "failed_at",
    }

    def build_entry(timestamp: Column, metric: str | None, delta: int) -> Column:
        return struct(
            timestamp.alias("moment"),
            lit(metric).alias("count"),
            lit(delta).alias("change"),
        )

    entries = [build_entry(col("placed_at"), None, 0)]
    for metric, time_col in metric_time_cols.items():
        entries += [
            build_entry(col(time_col), metric, 1),
            build_entry(add_seconds(time_col, lookback_days * DAY), metric, -1),
        ]
    # Probe rows have a null `count` and sort first in their second, so they exclude events that occur in that
    # second but still include those that expire in it.
    is_probe = col("count").isNull()
    timeline = (
        orders.select("requestor_id", "order_id", inline(array(*entries)))
        .filter(col("moment").isNotNull())
        .withColumn("order_id", when(is_probe, col("order_id")))
    )
    running_aggs = {
        metric: running_sum(when(col("count") == metric, col("change")).otherwise(0))
        for metric in metric_time_cols
    }
    is_order_placed = (col("count") == "prior_orders") & (col("change") > 0)
    running_aggs["previous_order_at"] = running_max(
        when(is_order_placed, col("moment"))
    )
    return (
        scan(
            timeline,
            ["requestor_id"],
            ["moment", "count"],
            find_hot_requestors(events),
            **running_aggs,
        )
        .filter(is_probe)
        .select(
            "requestor_id", "order_id", col("moment").alias("placed_at"), *running_aggs
        )
    )
