"""Aggregate events to one row per requestor and order."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lastleg.functions.clock import calendar_period, minutes_between
from lastleg.functions.numbers import indicator
from lastleg.functions.status import has_status, event_time_if_status
from lastleg.functions.text import blank_to_null
from lastleg.operators.events import (
    order_events,
    requestor_events,
    timed_events,
    with_status,
)
from lastleg.operators.funnel import DELIVERED, PENDING, reduce_with_milestones
from lastleg.schema import Rules, Status
from lastleg.sources.splits import with_enough_partitions

ORDER_KEY = ("order_id", "requestor_id")

_OUTCOMES = {
    "is_delivered": Status.Delivered,
    "is_cancelled": Status.Cancelled,
    "is_failed": Status.DeliveryFailed,
}

# Aggregate functions for merging an order's partial aggregates. All are idempotent, so duplicate rows have no effect.
_MERGE_AGGREGATES = {
    "placed_at": "min",
    "pin_code": "min",
    **dict.fromkeys(_OUTCOMES, "max"),
    "delivering_partner": "max",
    "pending_at": "min",
    "delivered_at": "max",
}


def order_facts(events: DataFrame, rules: Rules = Rules.CODED) -> DataFrame:
    """Return each order's month, PIN, outcomes, delivering partner and minutes to deliver for the requestor summary.

    A requestor's events without an order id are grouped into one row. The coded rules date an order by its first
    event and measure to its last delivery, even if that precedes the pending event. The documented rules date it
    by its anchor (first pending event) and measure to the first delivery after that.
    """
    return with_enough_partitions(
        events, lambda df: facts_from_progress(order_progress(df, rules))
    )


def signed_facts(events: DataFrame, sign: int = 1) -> DataFrame:
    """Return `order_facts` under the coded rules with a `sign` column: 1 to add the rows, -1 to retract them."""
    return order_facts(events).withColumn("sign", lit(sign))


def fact_changes(earlier: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the `signed_facts` delta for new events. `earlier` must hold all prior events of the affected orders."""
    return signed_facts(earlier.unionByName(arrived)).unionByName(
        signed_facts(earlier, -1)
    )


def order_progress(events: DataFrame, rules: Rules = Rules.CODED) -> DataFrame:
    """Aggregate events into per-order state. Under the coded rules, the state can be merged incrementally."""
    if rules is Rules.CODED:
        timestamps = {
            "pending_at": event_time_if_status(Status.PendingAssignment),
            "delivered_at": event_time_if_status(Status.Delivered),
        }
        return _aggregate_progress(
            with_status(events).withColumns(timestamps), placed_at=col("event_ts")
        )
    timestamps = {"pending_at": PENDING.time, "delivered_at": DELIVERED.time}
    aggregate_with_anchor_time = partial(
        _aggregate_progress, placed_at=coalesce("pending_at", "event_ts")
    )
    return reduce_with_milestones(
        events,
        [PENDING, DELIVERED],
        timestamps,
        aggregate_with_anchor_time,
        ["requestor_id"],
    )


def _aggregate_progress(events: DataFrame, placed_at: Column) -> DataFrame:
    return combine_progress(
        requestor_events(events).withColumns(
            outcome_indicators() | {"placed_at": placed_at}
        )
    )


def outcome_indicators() -> dict[str, Column]:
    """Return per-event expressions for the 0/1 outcome flags and the delivering partner. Requires a `status` column."""
    indicators = {
        name: indicator(has_status(status)) for name, status in _OUTCOMES.items()
    }
    return indicators | {
        "delivering_partner": when(
            has_status(Status.Delivered), blank_to_null("partner_id")
        )
    }


def combine_progress(views: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per requestor and order."""
    agg_exprs = [
        F.expr(f"{aggregate}({name}) AS {name}")
        for name, aggregate in _MERGE_AGGREGATES.items()
    ]
    return views.groupBy(*ORDER_KEY).agg(*agg_exprs)


def facts_from_progress(progress: DataFrame) -> DataFrame:
    """Derive the order month and delivery duration from the `order_progress` timestamps."""
    return progress.select(
        "requestor_id",
        "order_id",
        *calendar_period("placed_at"),
        "pin_code",
        *_OUTCOMES,
        "delivering_partner",
        minutes_between("pending_at", "delivered_at", 4)
        .cast("decimal(18,4)")
        .alias("minutes_to_deliver"),
    )


def orders_with_deliverer(facts: DataFrame) -> DataFrame:
    """Filter to orders with a non-null delivering partner."""
    return facts.filter(col("delivering_partner").isNotNull())


def published_delivery_times(facts: DataFrame) -> DataFrame:
    """Return each non-null delivery duration and its value rounded to two decimal places, half away from zero."""
    published_minutes = F.round("minutes_to_deliver", 2).alias("published_minutes")
    facts_with_duration = facts.filter(col("minutes_to_deliver").isNotNull())
    return facts_with_duration.select(
        "requestor_id", "order_id", "minutes_to_deliver", published_minutes
    )


def order_spans(events: DataFrame) -> DataFrame:
    """Return each order's first and last event timestamps and the minutes between them."""
    first_ts = F.min("event_ts")
    last_ts = F.max("event_ts")
    minutes = minutes_between(first_ts, last_ts, 4).cast("decimal(18,4)")
    orders = timed_events(events).groupBy("order_id")
    return orders.agg(
        first_ts.alias("first_event_at"),
        last_ts.alias("last_event_at"),
        minutes.alias("open_minutes"),
    )


def requestor_orders(events: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row per non-blank requestor and order id, with its placement time, minimum PIN and outcomes.

    `extra_aggs` are additional aggregates over the order's events and may reference the `status` column.
    Unused columns are pruned by the optimiser.
    """
    return (
        with_status(order_events(requestor_events(events)))
        .groupBy(*ORDER_KEY)
        .agg(
            F.min("event_ts").alias("placed_at"),
            F.min("pin_code").alias("pin_code"),
            *(
                F.max(indicator(has_status(status))).alias(name)
                for name, status in _OUTCOMES.items()
            ),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
    )


def placed_orders(events: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the `requestor_orders` rows with a non-null `placed_at`."""
    return requestor_orders(events, **extra_aggs).filter(col("placed_at").isNotNull())
