"""Streaming interval join of pickups to deliveries of the same order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when

from lastleg.functions.clock import MINUTE, seconds_between, time_bucket
from lastleg.functions.status import has_status, event_time_if_status
from lastleg.maintenance.history import EventHistory
from lastleg.operators.events import timed_events, with_status
from lastleg.schema import Status
from lastleg.sources.keyed_table import KeyedTable
from lastleg.sources.periods import slot_period
from lastleg.sources.table import Batch
from lastleg.streaming.live import LiveTable, Sink

_SLOT_KEY = ["order_id", "slot"]


def match_rides(feed: DataFrame, sink: Sink, max_minutes: int = 90) -> LiveTable:
    """Maintain pickup-delivery pairs regardless of arrival order. A pickup has a null delivery until it is matched."""
    ride_events = with_status(timed_events(feed)).filter(
        has_status(Status.PickedUp, Status.Delivered)
    )
    table_factory = partial(Rides, max_minutes=max_minutes)
    return sink.maintain(
        "rides", ride_events.select("order_id", "status", "event_ts"), table_factory
    )


class Rides:
    """Matched rides, keyed by order and time slot. The slot length is the maximum ride duration.

    A delivery can only match pickups in the same or the previous slot. Joining and upserting per slot bounds the work
    even if an app repeats an order's status indefinitely, because a slot has a limited number of distinct seconds.
    """

    def __init__(self, spark: SparkSession, path: str, max_minutes: int):
        self._max_seconds = max_minutes * MINUTE
        self._rides = KeyedTable(spark, path, _SLOT_KEY)
        self._day = slot_period(col("slot"), self._max_seconds)
        self._history = EventHistory(spark, f"{path}_events", self._day)

    def read(self) -> DataFrame:
        return self._rides.read().drop("slot")

    def apply(self, events: DataFrame, batch: Batch) -> None:
        if self._history.has_recorded(batch):
            return
        slot = time_bucket("event_ts", self._max_seconds)
        candidate_slots = when(
            has_status(Status.Delivered), array(slot - 1, slot)
        ).otherwise(array(slot))
        new_events = events.select(
            "order_id",
            explode(candidate_slots).alias("slot"),
            event_time_if_status(Status.PickedUp).alias("picked_up_at"),
            event_time_if_status(Status.Delivered).alias("delivered_at"),
        ).distinct()
        self._rides.upsert(
            self._match(
                self._history.with_earlier(
                    new_events, new_events.select(_SLOT_KEY), self._day
                )
            ),
            batch,
        )
        self._history.record(new_events, batch)

    def _match(self, ride_events: DataFrame) -> DataFrame:
        pickups, deliveries = (
            ride_events.select(*_SLOT_KEY, time_column).dropna().distinct().alias(alias)
            for alias, time_column in (
                ("pickup", "picked_up_at"),
                ("delivery", "delivered_at"),
            )
        )
        ride_seconds = seconds_between("picked_up_at", "delivered_at")
        key_conditions = [
            col(f"pickup.{name}") == col(f"delivery.{name}") for name in _SLOT_KEY
        ]
        joined = pickups.join(
            deliveries,
            [*key_conditions, ride_seconds.between(0, self._max_seconds)],
            "left",
        )
        return joined.select(
            "pickup.*", "delivered_at", ride_seconds.alias("ride_seconds")
        )
