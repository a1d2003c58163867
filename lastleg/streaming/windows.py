"""Streaming counts over event-time windows.

State for the status counts grows only with the number of PIN codes and windows. Exact distinct order counts with
unbounded lateness require one state row per order and window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from lastleg.functions.clock import MINUTE, seconds_between
from lastleg.functions.status import has_status
from lastleg.operators.events import timed_events, with_status
from lastleg.schema import Status
from lastleg.sources.keyed_table import KeyedTable
from lastleg.sources.periods import day_period
from lastleg.sources.table import Batch, Table
from lastleg.streaming.ingest import deduplicate_stream
from lastleg.streaming.live import LiveTable, Sink, make_batch_appender

_COUNTED_STATUSES = {
    "pending": Status.PendingAssignment,
    "accepted": Status.Accepted,
    "delivered": Status.Delivered,
    "cancelled": Status.Cancelled,
    "failed": Status.DeliveryFailed,
}


def status_windows(
    feed: DataFrame, sink: Sink, minutes: int = 15, max_lag_minutes: int = 60
) -> LiveTable:
    """Count events, in total and for each main status, per PIN code and tumbling window.

    Events with a null timestamp or received more than `max_lag_minutes` after it are routed to `late_events` instead.
    Lateness is evaluated per row, because a watermark would make it depend on arrival order.
    """
    key_columns = ["pin_code", "window_start"]
    counts_table = KeyedTable(sink.spark, f"{sink.folder}/status_windows", key_columns)
    late_table = Table(sink.spark, f"{sink.folder}/late_events")
    is_late = col("event_ts").isNull() | (
        seconds_between("event_ts", "received_at") > max_lag_minutes * MINUTE
    )
    window_counts = (
        with_status(feed.filter(~is_late))
        .withColumn("window_start", _explode_window_starts(minutes, minutes))
        .groupBy(*key_columns)
        .agg(
            count("*").alias("event_rows"),
            *(
                count_if(has_status(status)).alias(name)
                for name, status in _COUNTED_STATUSES.items()
            ),
        )
    )
    counts_query = sink.start("status_windows", window_counts, counts_table.upsert)
    return LiveTable(
        counts_table.read,
        [
            counts_query,
            sink.start(
                "late_events", feed.filter(is_late), make_batch_appender(late_table)
            ),
        ],
    )


def zone_demand(
    feed: DataFrame,
    areas: DataFrame,
    sink: Sink,
    minutes: int = 60,
    slide_minutes: int = 15,
) -> LiveTable:
    """Maintain exact counts of distinct pending orders per zone and sliding window.

    An order increments a window's count the first time it appears there, so no window has to store a set of order IDs.
    """
    key_columns = ["city_name", "zone_name", "window_start"]
    counts_table = KeyedTable(
        sink.spark,
        f"{sink.folder}/zone_demand",
        key_columns,
        period=day_period("window_start"),
    )
    pending_orders = (
        with_status(timed_events(feed))
        .filter(has_status(Status.PendingAssignment))
        .join(areas, "pin_code", "left")
        .withColumn("window_start", _explode_window_starts(minutes, slide_minutes))
        .select(*key_columns, "order_id")
    )

    def increment_counts(new_orders: DataFrame, batch: Batch) -> None:
        counts = new_orders.groupBy(*key_columns).agg(count("*").alias("order_count"))
        if counts_table.exists():
            combined = counts.unionByName(
                counts_table.matching(
                    counts.select(*key_columns), day_period("window_start")
                )
            )
            counts = combined.groupBy(*key_columns).agg(
                F.sum("order_count").alias("order_count")
            )
        counts_table.upsert(counts, batch)

    return LiveTable(
        counts_table.read,
        [
            sink.start(
                "zone_demand", deduplicate_stream(pending_orders), increment_counts
            )
        ],
    )


def _explode_window_starts(minutes: int, slide_minutes: int) -> Column:
    """Return a window start column that yields one row per window containing the event time."""
    return window("event_ts", f"{minutes} minutes", f"{slide_minutes} minutes")["start"]
