"""Event-level views of the summary inputs, for debugging why an event was or was not counted."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.functions import clock
from lastleg.operators import events, orders, steps
from lastleg.reports import quality
from lastleg.sources.dataset import read_catalog, read_log


def event_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full event log, enforcing its declared schema."""
    return read_log(spark, data_dir)


def event_preview(spark: SparkSession, data_dir: str, rows: int = 1) -> DataFrame:
    """Return sample rows to check that a load mapped its values to the right columns."""
    return read_log(spark, data_dir).limit(rows)


def order_sample(spark: SparkSession, data_dir: str, rate: float = 0.05) -> DataFrame:
    """Sample orders deterministically, keeping all their events so that funnels and stage durations stay valid."""
    return events.sample_orders(read_log(spark, data_dir), rate)


def partner_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events included in the partner summary."""
    return events.partner_events(read_log(spark, data_dir))


def requestor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events included in the requestor summary."""
    return events.requestor_events(read_log(spark, data_dir))


def status_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its canonical status name, matched ignoring case and accents."""
    return events.with_status_name(read_log(spark, data_dir))


def event_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month and year of each event."""
    return read_log(spark, data_dir).select(
        "order_id", "event_ts", *clock.calendar_period("event_ts")
    )


def filled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by which of their three id columns are populated."""
    return quality.filled_ids(read_log(spark, data_dir))


def event_outcome_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome indicators and delivering partner for each event."""
    indicators = [
        expr.alias(name) for name, expr in orders.outcome_indicators().items()
    ]
    return events.with_status(read_log(spark, data_dir)).select(
        "order_id", "event_ts", *indicators
    )


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's events with a sequence number and the time since the previous event."""
    return steps.order_timeline(
        read_log(spark, data_dir), read_catalog(spark, data_dir)
    )
