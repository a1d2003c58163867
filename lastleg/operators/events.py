"""Event filters and status normalisation."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from lastleg.functions.clock import start_of_day
from lastleg.functions.status import status_code, status_key, status_name
from lastleg.functions.text import is_not_blank
from lastleg.operators.hot_keys import HotKeys

_SAMPLE_RANGE = 2**53


def with_status(events: DataFrame) -> DataFrame:
    """Add `status`: the `Status` value matching `order_status`, ignoring case and accents, or null if unknown."""
    return events.withColumn("status", status_code("order_status"))


def with_status_name(events: DataFrame) -> DataFrame:
    """Add `status_name`: the canonical name of `order_status`, or null if unknown."""
    return (
        with_status(events)
        .withColumn("status_name", status_name("status"))
        .drop("status")
    )


def with_catalog_entry(
    events: DataFrame, catalog: DataFrame, how: str = "left"
) -> DataFrame:
    """Join events to the catalog on normalised status. An inner join keeps only known statuses."""
    keyed_catalog = catalog.withColumn("_spelling", status_key("status_name"))
    keyed_events = events.withColumn("_spelling", status_key("order_status"))
    return keyed_events.join(keyed_catalog, "_spelling", how).drop("_spelling")


def order_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null `order_id`."""
    return events.filter(col("order_id").isNotNull())


def timed_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null `order_id` and `event_ts`, as required for an order's timeline."""
    return order_events(events).filter(col("event_ts").isNotNull())


def events_before(events: DataFrame, day: date) -> DataFrame:
    """Return events with a timestamp before the start of `day`."""
    return events.filter(col("event_ts") < start_of_day(day))


def partner_events(events: DataFrame) -> DataFrame:
    """Return events for the partner summary. Null and empty (unassigned) IDs are dropped; whitespace IDs are kept."""
    return events.filter(col("partner_id") != "")


def requestor_events(events: DataFrame) -> DataFrame:
    """Return events with a non-blank `requestor_id` for the requestor summary. IDs are not trimmed."""
    return events.filter(is_not_blank("requestor_id"))


def find_hot_orders(events: DataFrame) -> HotKeys:
    """Find orders with too many events for one task."""
    return HotKeys.find(order_events(events), "order_id")


def apply_per_order(
    events: DataFrame, plan: Callable[[DataFrame, HotKeys], DataFrame]
) -> DataFrame:
    """Apply a per-order plan separately to ordinary orders and any hot orders, and union the results."""
    return find_hot_orders(events).apart(events, plan)


def find_hot_requestors(events: DataFrame) -> HotKeys:
    """Find requestors with too many events for one task."""
    return HotKeys.find(requestor_events(events), "requestor_id")


def sample_orders(events: DataFrame, rate: float) -> DataFrame:
    """Sample a fraction of orders and return all of their events.

    Sampling hashes `order_id`, so it is deterministic and a lower rate gives a subset of a higher rate's sample.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the rate must lie between 0 and 1, not {rate}")
    hash_bucket = pmod(xxhash64("order_id"), lit(_SAMPLE_RANGE))
    return order_events(events).filter(hash_bucket < int(rate * _SAMPLE_RANGE))
