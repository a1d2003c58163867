"""Alerts for orders that no partner accepts in time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lastleg.functions.clock import MINUTE, add_seconds
from lastleg.maintenance.history import EventHistory
from lastleg.maintenance.incremental import Days
from lastleg.operators.funnel import ANSWERED, PENDING, find_milestones, funnel_events
from lastleg.sources.keyed_table import KeyedTable
from lastleg.sources.periods import day_period
from lastleg.sources.scratch import materialize
from lastleg.sources.table import Batch, Table
from lastleg.streaming.live import LiveTable, Sink

_FUNNEL = (PENDING, ANSWERED)


def unassigned_alerts(feed: DataFrame, sink: Sink, minutes: int = 10) -> LiveTable:
    """Store an alert for each order that is neither accepted nor cancelled within `minutes`."""
    return sink.maintain_by_order(
        "unassigned_alerts", feed, partial(UnassignedAlerts, minutes=minutes)
    )


class UnassignedAlerts:
    """Maintains alerts for overdue orders, plus a small state table of unanswered orders that are not yet due.

    The current time is the maximum `received_at` across all events, so an order can time out without a new event of
    its own. Any new event for an order, however late, triggers a re-evaluation that may update or retract its alert.
    """

    def __init__(self, spark: SparkSession, path: str, minutes: int):
        self._allowed_seconds = minutes * MINUTE
        self._alerts = KeyedTable(spark, path, ["order_id"])
        self._watched = Table(spark, f"{path}_watched")
        self._clock = Table(spark, f"{path}_clock")
        self._history = EventHistory(spark, f"{path}_events", day_period("event_ts"))

    def read(self) -> DataFrame:
        return self._alerts.read()

    def apply(self, events: DataFrame, batch: Batch, days: Days = None) -> None:
        if self._history.has_recorded(batch):
            return
        self._advance_clock(events, batch)
        new_events = funnel_events(events, _FUNNEL)
        affected_orders = new_events.select("order_id").distinct()
        candidates = self._unanswered(
            self._history.with_earlier(new_events, affected_orders, days)
        )
        if self._watched.exists():
            candidates = candidates.unionByName(
                self._watched.read().join(affected_orders, "order_id", "left_anti")
            )
        candidates = materialize(
            candidates.withColumn("is_due", col("due_at") < self._clock.read().scalar())
        )
        self._alerts.upsert(
            candidates.filter("is_due").drop("is_due"), batch, clear=affected_orders
        )
        self._watched.replace(candidates.filter("NOT is_due").drop("is_due"), batch)
        self._history.record(new_events, batch)
        for state_table in (self._watched, self._clock):
            state_table.discard_superseded()

    def _advance_clock(self, events: DataFrame, batch: Batch) -> None:
        timestamps = events.select("received_at")
        if self._clock.exists():
            timestamps = timestamps.unionByName(self._clock.read())
        self._clock.replace(
            timestamps.agg(F.max("received_at").alias("received_at")), batch
        )

    def _unanswered(self, events: DataFrame) -> DataFrame:
        due_at = add_seconds(PENDING.time, self._allowed_seconds)
        return (
            find_milestones(events, _FUNNEL)
            .filter(~ANSWERED.is_reached | (ANSWERED.time > due_at))
            .select(
                "order_id",
                PENDING.pin,
                PENDING.time.alias("pending_at"),
                due_at.alias("due_at"),
            )
        )
