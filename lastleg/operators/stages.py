"""The four timed stages of a delivery, each attributed to the partner who completed it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from lastleg.functions.clock import calendar_period, minutes_between, seconds_between
from lastleg.operators.funnel import (
    ACCEPTED,
    DELIVERED,
    DELIVERY_FUNNEL,
    DOORSTEP,
    PENDING,
    PICKED_UP,
    Milestone,
    find_anchors,
    find_milestones,
)


@dataclass(frozen=True)
class Stage:
    """The interval from a milestone's prerequisite (`gate`) to the milestone. `summary_column` holds its mean duration."""

    name: str
    end: Milestone
    summary_column: str

    @property
    def seconds(self) -> Column:
        return seconds_between(self.end.gate.time, self.end.time)

    @property
    def funnel(self) -> list[Milestone]:
        """The milestones that this stage depends on, in funnel order."""
        milestones = [self.end]
        while milestones[0].gate:
            milestones.insert(0, milestones[0].gate)
        return milestones


ACCEPT = Stage("ACCEPT", ACCEPTED, "time_to_accept")
PICKUP = Stage("PICKUP", PICKED_UP, "time_to_pickup")
RIDE = Stage("DOORSTEP", DOORSTEP, "time_to_arrive_at_doorstep")
DELIVER = Stage("DELIVER", DELIVERED, "time_to_deliver")
STAGES = (ACCEPT, PICKUP, RIDE, DELIVER)


def order_anchors(events: DataFrame) -> DataFrame:
    """Return the PIN and timestamp of each order's anchor (first pending event)."""
    return find_anchors(events).select(
        "order_id", PENDING.pin, PENDING.time.alias("pending_at")
    )


def order_milestones(events: DataFrame) -> DataFrame:
    """Return one row per order that has been pending, with the timestamp and partner of each milestone."""
    columns = [PENDING.pin, PENDING.time.alias("pending_at")]
    for milestone in DELIVERY_FUNNEL[1:]:
        columns += [
            milestone.time.alias(f"{milestone.name}_at"),
            milestone.partner.alias(f"{milestone.name}_by"),
        ]
    return find_milestones(events, DELIVERY_FUNNEL).select("order_id", *columns)


def stage_times(events: DataFrame, *stages: Stage) -> DataFrame:
    """Return one row per order and completed stage, with the anchor's PIN and timestamp. Null partners are included."""
    funnel = list(
        dict.fromkeys(milestone for stage in stages for milestone in stage.funnel)
    )
    stage_structs = [
        struct(
            lit(stage.name).alias("stage_type"),
            stage.end.partner.alias("partner_id"),
            stage.end.gate.time.alias("started_at"),
            stage.end.time.alias("ended_at"),
        )
        for stage in stages
    ]
    return (
        find_milestones(events, funnel)
        .select(
            "order_id",
            PENDING.pin,
            PENDING.time.alias("pending_at"),
            inline(array(*stage_structs)),
        )
        .filter(col("ended_at").isNotNull())
        .withColumn("seconds", seconds_between("started_at", "ended_at"))
    )


def stage_metrics(events: DataFrame, stages: Sequence[Stage] = STAGES) -> DataFrame:
    """Return each completed stage's duration in minutes, with the PIN and month of the order's first pending event.

    A stage completed by an event with a null partner is excluded, but that event still starts the next stage.
    A change of partner does not reset a stage's start time.
    """
    return (
        stage_times(events, *stages)
        .filter(col("partner_id").isNotNull())
        .select(
            "order_id",
            "pin_code",
            "partner_id",
            *calendar_period("pending_at"),
            "stage_type",
            minutes_between("started_at", "ended_at", 2)
            .cast("decimal(10,2)")
            .alias("duration_minutes"),
        )
    )
