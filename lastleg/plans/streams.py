"""Tables maintained by streaming queries.

By default a plan processes all available files and returns the table. Given a trigger interval such as
`every="30 seconds"`, it keeps processing new files until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from lastleg.sources.dataset import read_areas, stream_feed, stream_upload_lines
from lastleg.sources.scratch import create_scratch_folder
from lastleg.streaming import alerts, ingest, rides, sessions, summaries, windows
from lastleg.streaming.live import Sink


def _create_sink(
    spark: SparkSession, output: str | None, trigger_interval: str | None
) -> Sink:
    return Sink(spark, output or create_scratch_folder(spark), trigger_interval)


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest CSV lines as they arrive, quarantining invalid lines instead of failing the query."""
    return ingest.load_lines(
        stream_upload_lines(spark, data_dir), _create_sink(spark, output, every)
    ).wait()


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate feed events so that replays cannot inflate the status totals."""
    return ingest.deduplicate_events(
        stream_feed(spark, data_dir), _create_sink(spark, output, every)
    ).wait()


def stream_status_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count the main statuses per PIN in 15-minute tumbling windows, separating out events that arrive too late."""
    return windows.status_windows(
        stream_feed(spark, data_dir), _create_sink(spark, output, every)
    ).wait()


def stream_zone_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count orders requesting a partner per zone over a one-hour sliding window, for dispatch."""
    areas = read_areas(spark, data_dir)
    return windows.zone_demand(
        stream_feed(spark, data_dir), areas, _create_sink(spark, output, every)
    ).wait()


def stream_stage_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each order's stage durations, handling out-of-order events."""
    return summaries.stage_metrics(
        stream_feed(spark, data_dir), _create_sink(spark, output, every)
    ).wait()


def stream_delivery_statistics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the partner summary from the feed, with accurate status counts."""
    return summaries.delivery_statistics(
        stream_feed(spark, data_dir), _create_sink(spark, output, every)
    ).wait()


def stream_requestor_statistics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the requestor summary from the feed."""
    return summaries.requestor_statistics(
        stream_feed(spark, data_dir), _create_sink(spark, output, every)
    ).wait()


def stream_unassigned_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert for each order not accepted within ten minutes, even if it has no further events."""
    return alerts.unassigned_alerts(
        stream_feed(spark, data_dir), _create_sink(spark, output, every)
    ).wait()


def stream_pickup_delivery_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match pickups to deliveries to measure ride duration and detect undelivered parcels."""
    return rides.match_rides(
        stream_feed(spark, data_dir), _create_sink(spark, output, every)
    ).wait()


def stream_partner_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Group each partner's events into work sessions based on inactivity gaps."""
    return sessions.partner_sessions(
        stream_feed(spark, data_dir), _create_sink(spark, output, every)
    ).wait()
