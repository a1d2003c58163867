"""Sequence the events within each order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lastleg.functions.clock import seconds_between
from lastleg.operators.events import (
    find_hot_orders,
    order_events,
    timed_events,
    with_catalog_entry,
)
from lastleg.operators.hot_keys import HotKeys
from lastleg.operators.sequence import (
    WindowMeasure,
    deduplicate,
    position,
    previous,
    scan,
)

_STEP_ORDER = ("event_ts", "status_rank")
_EVENT_ORDER = (*_STEP_ORDER, "partner_id", "pin_code", "order_status", "requestor_id")


def order_timeline(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Number the events within each order, including duplicates, and add the seconds since the previous event.

    Timestamp ties are broken by status rank, then by the remaining columns.
    """
    ranked = with_catalog_entry(order_events(events), catalog).select(
        "order_id", *_EVENT_ORDER
    )
    numbered = scan(
        ranked,
        ["order_id"],
        _EVENT_ORDER,
        find_hot_orders(events),
        event_no=position(),
        before=previous("event_ts"),
    )
    return numbered.select(
        "order_id",
        col("event_no").cast("int"),
        "requestor_id",
        "partner_id",
        "pin_code",
        "order_status",
        "event_ts",
        seconds_between("before", "event_ts").alias("gap_seconds"),
    )


def order_steps(
    events: DataFrame,
    catalog: DataFrame,
    hot: HotKeys,
    *extra_cols: str,
    **measures: WindowMeasure
) -> DataFrame:
    """Return each order's steps: its distinct (timestamp, known status) pairs, with the catalog columns.

    `extra_cols` names additional columns to keep, which must be constant within an order.
    """

    def build_steps(df: DataFrame, hot: HotKeys) -> DataFrame:
        return with_step_measures(
            deduplicate(df, ["order_id"], _STEP_ORDER, hot), hot, **measures
        )

    matched_events = with_catalog_entry(timed_events(events), catalog, "inner")
    return hot.apart(
        matched_events.select("order_id", "event_ts", *catalog.columns, *extra_cols),
        build_steps,
    )


def with_step_measures(
    steps: DataFrame, hot: HotKeys, **measures: WindowMeasure
) -> DataFrame:
    """Add window measures over each order's steps, sorted by timestamp and then status rank."""
    return scan(steps, ["order_id"], _STEP_ORDER, hot, **measures)
