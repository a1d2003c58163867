"""Sessionization of partner events by inactivity gap.

Event time is bucketed into slots the length of the maximum gap, so a partner's events in one slot always belong to
the same session. Sessions can then be computed over slots, and even the busiest partner has only a few per day.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lag, sequence, when

from lastleg.functions.clock import MINUTE, seconds_between, time_bucket
from lastleg.functions.status import has_status
from lastleg.functions.text import is_not_blank
from lastleg.maintenance.history import EventHistory
from lastleg.operators.events import with_status
from lastleg.operators.joins import filter_by_keys, join_lookup
from lastleg.schema import Status
from lastleg.sources.keyed_table import KeyedTable
from lastleg.sources.periods import slot_period
from lastleg.sources.scratch import materialize
from lastleg.sources.table import Batch
from lastleg.streaming.live import LiveTable, Sink

_SESSION_KEY = ["partner_id", "session_start"]
_SLOT_KEY = ["partner_id", "slot"]


def partner_sessions(
    feed: DataFrame, sink: Sink, max_pause_minutes: int = 60
) -> LiveTable:
    """Maintain all sessions, including open ones, with exact order and delivery counts.

    Spark's built-in session windows close at the watermark, after which a late event could no longer merge two sessions.
    """
    partner_events = with_status(feed).filter(
        is_not_blank("partner_id") & col("event_ts").isNotNull()
    )
    table_factory = partial(PartnerSessions, max_pause_minutes=max_pause_minutes)
    return sink.maintain(
        "partner_sessions",
        partner_events.select("partner_id", "order_id", "status", "event_ts"),
        table_factory,
    )


class PartnerSessions:
    """Sessions and the activity history per partner, slot and order. A batch recomputes only nearby sessions.

    Activity is partitioned by day, and each session's time range is indexed under every day it overlaps or borders, so
    a batch reads only its own days and those of the sessions it reopens.
    """

    def __init__(self, spark: SparkSession, path: str, max_pause_minutes: int):
        self._max_pause = max_pause_minutes * MINUTE
        self._sessions = KeyedTable(spark, path, _SESSION_KEY)
        self._by_day = KeyedTable(
            spark, f"{path}_by_day", [*_SESSION_KEY, "day"], period=col("day")
        )
        self._day = slot_period(col("slot"), self._max_pause)
        self._history = EventHistory(spark, f"{path}_activity", self._day, "partner_id")

    def read(self) -> DataFrame:
        return self._sessions.read()

    def apply(self, events: DataFrame, batch: Batch) -> None:
        new_activity = materialize(
            events.groupBy(
                "partner_id",
                time_bucket("event_ts", self._max_pause).alias("slot"),
                "order_id",
            ).agg(
                F.min("event_ts").alias("first_ts"),
                F.max("event_ts").alias("last_ts"),
                bool_or(has_status(Status.Delivered)).alias("is_delivered"),
            )
        )
        if not self._by_day.has_applied(batch):
            activity, reopened_sessions = new_activity, None
            if self._by_day.exists():
                reopened_sessions = materialize(self._sessions_near(new_activity))
                activity = self._history.with_earlier(
                    new_activity,
                    self._by_slot(reopened_sessions).select(_SLOT_KEY),
                    self._day,
                )
            sessions = materialize(self._sessions_of(activity))
            self._sessions.upsert(sessions, batch, clear=reopened_sessions)
            self._by_day.upsert(
                self._spans(sessions),
                batch,
                clear=reopened_sessions and self._spans(reopened_sessions),
            )
        self._history.record(new_activity, batch)

    def _sessions_near(self, new_activity: DataFrame) -> DataFrame:
        candidates = self._by_day.matching(
            new_activity.select("partner_id", self._day.alias("day")), col("day")
        )
        return (
            filter_by_keys(
                self._by_slot(candidates, margin=1), new_activity.select(_SLOT_KEY)
            )
            .drop("slot", "day")
            .distinct()
        )

    def _spans(self, sessions: DataFrame) -> DataFrame:
        return (
            self._by_slot(sessions, margin=1)
            .select(*_SESSION_KEY, "session_end", self._day.alias("day"))
            .distinct()
        )

    def _by_slot(self, sessions: DataFrame, margin: int = 0) -> DataFrame:
        first_slot, last_slot = (
            time_bucket(column, self._max_pause)
            for column in ("session_start", "session_end")
        )
        return sessions.withColumn(
            "slot", explode(sequence(first_slot - margin, last_slot + margin))
        )

    def _sessions_of(self, activity: DataFrame) -> DataFrame:
        slots = activity.groupBy(*_SLOT_KEY).agg(
            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
        )
        window = Window.partitionBy("partner_id").orderBy("slot")
        gap = seconds_between(lag("last_ts").over(window), "first_ts")
        session_starts = slots.withColumn(
            "opening", when(gap.isNull() | (gap > self._max_pause), col("first_ts"))
        )
        return (
            join_lookup(
                activity,
                session_starts.select(
                    *_SLOT_KEY, F.max("opening").over(window).alias("session_start")
                ),
                _SLOT_KEY,
            )
            .groupBy(*_SESSION_KEY, "order_id")
            .agg(
                F.max("last_ts").alias("last_ts"),
                bool_or("is_delivered").alias("is_delivered"),
            )
            .groupBy(*_SESSION_KEY)
            .agg(
                F.max("last_ts").alias("session_end"),
                count("order_id").alias("order_count"),
                count(when(col("is_delivered"), col("order_id"))).alias(
                    "delivered_orders"
                ),
            )
        )
