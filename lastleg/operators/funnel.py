"""Funnel milestones: each order's first matching event at or after a prerequisite milestone (its gate).

A funnel is a list of milestones. The first is its anchor, and the others may use any earlier one as their gate,
so a funnel can branch. A reached milestone is a struct of `event_ts`, `status`, `partner_id` and `pin_code`
from a single event, with ties broken in that field order. An unreached milestone is null.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, expr, lit, when

from lastleg.functions.status import has_status
from lastleg.operators.events import find_hot_orders, timed_events, with_status
from lastleg.operators.hot_keys import HotKeys, Plan
from lastleg.schema import Status
from lastleg.sources.scratch import materialize

_EVENT_FIELDS = ("event_ts", "status", "partner_id", "pin_code")


@dataclass(frozen=True)
class Milestone:
    """The earliest event at or after `gate` matching one of `statuses`, if given. `name` is the output column."""

    name: str
    statuses: tuple[Status, ...] = ()
    gate: "Milestone | None" = None

    @property
    def time(self) -> Column:
        return expr(f"{self.name}.event_ts")

    @property
    def status(self) -> Column:
        return expr(f"{self.name}.status")

    @property
    def partner(self) -> Column:
        return expr(f"{self.name}.partner_id")

    @property
    def pin(self) -> Column:
        return expr(f"{self.name}.pin_code")

    @property
    def is_reached(self) -> Column:
        return expr(f"{self.name} IS NOT NULL")

    @property
    def depth(self) -> int:
        return self.gate.depth + 1 if self.gate else 0

    @property
    def condition(self) -> str:
        """SQL predicate that checks whether the `event` struct is a candidate for this milestone."""
        time_filter = (
            f"event.event_ts >= {self.gate.name}.event_ts"
            if self.gate
            else "event.event_ts IS NOT NULL"
        )
        if not self.statuses:
            return time_filter
        return f"event.status IN ({', '.join(str(status.value) for status in self.statuses)}) AND {time_filter}"


Funnel = Sequence[Milestone]

PENDING = Milestone("pending", (Status.PendingAssignment,))
ACCEPTED = Milestone("accepted", (Status.Accepted,), PENDING)
PICKED_UP = Milestone("picked_up", (Status.PickedUp,), ACCEPTED)
DOORSTEP = Milestone("doorstep", (Status.ArrivedatDoorStep,), PICKED_UP)
DELIVERED = Milestone("delivered", (Status.Delivered,), PENDING)
DELIVERY_FUNNEL = (PENDING, ACCEPTED, PICKED_UP, DOORSTEP, DELIVERED)

# Ends the wait for partner assignment. Accepted wins a timestamp tie because it has the lower status value.
ANSWERED = Milestone("answered", (Status.Accepted, Status.Cancelled), PENDING)


def find_anchors(events: DataFrame, anchor: Milestone = PENDING) -> DataFrame:
    """Return `order_id` and the anchor for each order that has one. A min aggregate needs no skew handling."""
    candidates = _milestone_candidates(with_status(events), [anchor])
    return candidates.groupBy("order_id").agg(F.min(_event_struct()).alias(anchor.name))


def find_milestones(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Return `order_id` and one column per milestone for each order that reached the funnel's anchor."""
    return (
        find_hot_orders(events)
        .route(
            _milestone_candidates(with_status(events), funnel),
            ordinary=lambda subset: _find_milestones_collected(subset, funnel).drop(
                "events"
            ),
            hot=lambda subset: _find_milestones_by_depth(materialize(subset), funnel),
        )
        .filter(funnel[0].is_reached)
    )


def reduce_with_milestones(
    events: DataFrame,
    funnel: Funnel,
    derived_cols: dict[str, Column],
    aggregate: Plan,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `derived_cols`, computed from each order's milestones, to its events and apply `aggregate`.

    Events keep `order_id`, `event_ts`, `status`, `partner_id`, `pin_code` and `extra_cols`. Those with a null
    `order_id` have no milestones. `aggregate` must group by `order_id`, which needs no additional shuffle.
    """

    def aggregate_ordinary(subset: DataFrame) -> DataFrame:
        orders = _find_milestones_collected(subset, funnel, extra_cols).withColumns(
            derived_cols
        )
        return aggregate(orders.selectExpr("order_id", *derived_cols, "inline(events)"))

    def aggregate_hot(subset: DataFrame) -> DataFrame:
        subset = materialize(subset)
        orders = broadcast(_find_milestones_by_depth(subset, funnel))
        return aggregate(
            subset.join(orders, "order_id", "left").withColumns(derived_cols)
        )

    def aggregate_unkeyed(subset: DataFrame) -> DataFrame:
        null_milestones = {
            milestone.name: when(lit(False), _event_struct()) for milestone in funnel
        }
        return aggregate(subset.withColumns(null_milestones).withColumns(derived_cols))

    df = with_status(events).selectExpr("order_id", *_EVENT_FIELDS, *extra_cols)
    return HotKeys.find(events, "order_id").route(
        df, ordinary=aggregate_ordinary, hot=aggregate_hot, unkeyed=aggregate_unkeyed
    )


def funnel_events(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Select only the events and columns needed to compute the funnel's milestones."""
    candidates = _filter_funnel_statuses(with_status(events), funnel)
    return candidates.select(
        "order_id", "partner_id", "pin_code", "order_status", "event_ts"
    )


def _event_struct(extra_cols: Sequence[str] = ()) -> Column:
    return expr(f"struct({', '.join([*_EVENT_FIELDS, *extra_cols])})")


def _filter_funnel_statuses(events: DataFrame, funnel: Funnel) -> DataFrame:
    if not all(milestone.statuses for milestone in funnel):
        return timed_events(events)
    statuses = {status for milestone in funnel for status in milestone.statuses}
    return timed_events(events).filter(has_status(*sorted(statuses)))


def _milestone_candidates(events: DataFrame, funnel: Funnel) -> DataFrame:
    return _filter_funnel_statuses(events, funnel).selectExpr(
        "order_id", *_EVENT_FIELDS
    )


def _find_milestones_collected(
    events: DataFrame, funnel: Funnel, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per order with its milestones and an array of its `events`. Not suitable for hot orders."""
    orders = events.groupBy("order_id").agg(
        collect_list(_event_struct(extra_cols)).alias("events")
    )
    for milestone in funnel:
        earliest_sql = f"array_min(filter(events, event -> {milestone.condition}))"
        orders = orders.selectExpr(
            "*", f"if(order_id IS NULL, NULL, {earliest_sql}) AS {milestone.name}"
        )
    # Passing the milestones through a generator stops the optimizer from inlining each array search into
    # downstream searches and filters, where it would be re-evaluated for every event of the order.
    milestone_names = ", ".join(milestone.name for milestone in funnel)
    return orders.selectExpr(
        "order_id", "events", f"inline(array(struct({milestone_names})))"
    )


def _find_milestones_by_depth(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Find the milestones of hot orders one level at a time, keeping their events distributed across tasks."""

    def select_candidates(level: Funnel) -> DataFrame:
        return _milestone_candidates(events, level).select(
            "order_id", _event_struct().alias("event")
        )

    def build_min_exprs(level: Funnel) -> list[Column]:
        return [
            expr(f"min(if({milestone.condition}, event, NULL)) AS {milestone.name}")
            for milestone in level
        ]

    by_depth = attrgetter("depth")
    roots, *levels = [
        list(level) for _, level in groupby(sorted(funnel, key=by_depth), key=by_depth)
    ]
    orders = select_candidates(roots).groupBy("order_id").agg(*build_min_exprs(roots))
    for level in levels:
        # Include root events so the inner join keeps orders that have no candidates at this level.
        joined = select_candidates(roots + level).join(broadcast(orders), "order_id")
        orders = joined.groupBy(*orders.columns).agg(*build_min_exprs(level))
    return orders
