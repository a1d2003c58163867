"""Reports on partner assignment wait times and their effect on cancellations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    desc,
    product,
    when,
)

from lastleg.functions.clock import MINUTE, month_start, seconds_between
from lastleg.functions.numbers import integer_divide
from lastleg.operators.events import timed_events
from lastleg.operators.funnel import (
    ANSWERED,
    PENDING,
    Milestone,
    find_milestones,
    reduce_with_milestones,
)
from lastleg.schema import Status


def cancellation_by_wait(
    events: DataFrame, bucket_minutes: Sequence[int] = (0, 2, 5, 10, 20, 30)
) -> DataFrame:
    """Count orders cancelled during or after the wait for a partner, by month and wait-time bucket."""
    cancelled = Milestone("cancelled", (Status.Cancelled,), ANSWERED)
    wait_bucket = array_max(
        array(*(when(col("wait") >= start * MINUTE, start) for start in bucket_minutes))
    )
    cancelled_while_waiting = ANSWERED.status == Status.Cancelled.value
    return (
        find_milestones(events, [PENDING, ANSWERED, cancelled])
        .filter(ANSWERED.is_reached)
        .withColumn("wait", seconds_between(PENDING.time, ANSWERED.time))
        .groupBy(
            month_start(PENDING.time).alias("order_month"),
            wait_bucket.alias("wait_from_minutes"),
        )
        .agg(
            count("*").alias("order_count"),
            count_if(cancelled_while_waiting).alias("cancelled_waiting"),
            count_if(~cancelled_while_waiting & cancelled.is_reached).alias(
                "cancelled_later"
            ),
            (count(cancelled.name) / count("*")).alias("cancel_share"),
        )
    )


def acceptance_survival(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier probability that an order is still unassigned after each minute, per city.

    A wait is censored at cancellation or, if the order is never accepted or cancelled, at its last event.
    """
    milestone_cols = {
        "anchor_pin": PENDING.pin,
        "pending_at": PENDING.time,
        "answered_at": ANSWERED.time,
        "was_accepted": ANSWERED.status.eqNullSafe(Status.Accepted.value),
    }

    def compute_wait_minutes(events: DataFrame) -> DataFrame:
        wait_seconds = seconds_between(
            "pending_at", coalesce("answered_at", F.max("event_ts"))
        )
        return events.groupBy("order_id", *milestone_cols).agg(
            integer_divide(wait_seconds, MINUTE).alias("wait_minute")
        )

    wait_times = reduce_with_milestones(
        timed_events(events), [PENDING, ANSWERED], milestone_cols, compute_wait_minutes
    )
    counts_by_minute = (
        wait_times.join(areas, col("anchor_pin") == col("pin_code"))
        .groupBy("city_name", "wait_minute")
        .agg(
            count_if("was_accepted").alias("accepted"),
            count_if(~col("was_accepted")).alias("censored"),
        )
    )
    city_window = Window.partitionBy("city_name")
    at_risk = F.sum(col("accepted") + col("censored")).over(
        city_window.orderBy(desc("wait_minute"))
    )
    survival_prob = product(1 - col("accepted") / col("at_risk")).over(
        city_window.orderBy("wait_minute")
    )
    risk_table = counts_by_minute.select(
        "city_name", "wait_minute", at_risk.alias("at_risk"), "accepted", "censored"
    )
    return risk_table.withColumn("still_waiting", survival_prob)
