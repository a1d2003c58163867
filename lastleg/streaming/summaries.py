"""Incremental updates of the stage metrics and both monthly summaries from the feed, avoiding a full refresh."""

from functools import partial

from pyspark.sql import DataFrame

from lastleg.maintenance.incremental import (
    PartnerSummary,
    RequestorSummary,
    StageMetrics,
)
from lastleg.operators.events import requestor_events
from lastleg.schema import EVENT_COLUMNS, Rules
from lastleg.streaming.live import LiveTable, Sink


def stage_metrics(feed: DataFrame, sink: Sink) -> LiveTable:
    """Insert, update and delete order stage metrics as events arrive."""
    return sink.maintain_by_order(
        "live_stage_metrics", feed.select(*EVENT_COLUMNS), StageMetrics
    )


def delivery_statistics(feed: DataFrame, sink: Sink) -> LiveTable:
    """Update the affected groups of the partner summary using the documented rules. Duplicate events are counted."""
    table_factory = partial(PartnerSummary, rules=Rules.DOCUMENTED)
    return sink.maintain_by_order(
        "live_delivery_statistics", feed.select(*EVENT_COLUMNS), table_factory
    )


def requestor_statistics(feed: DataFrame, sink: Sink) -> LiveTable:
    """Update the requestor summary rows affected by each micro-batch."""
    events = requestor_events(feed).select(*EVENT_COLUMNS)
    return sink.maintain_by_order(
        "live_requestor_statistics",
        events,
        RequestorSummary,
        ["requestor_id", "order_id"],
    )
