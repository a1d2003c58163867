"""Streaming ingestion jobs that append events to a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from lastleg.schema import EVENT_COLUMNS
from lastleg.sources.csv_lines import bad_lines, get_valid_events, parse_lines
from lastleg.sources.table import Batch, Table
from lastleg.streaming.live import LiveTable, Sink, make_batch_appender


def load_lines(lines: DataFrame, sink: Sink) -> LiveTable:
    """Append valid CSV lines to `live_staging` and malformed ones, with the rejection reason, to `live_quarantine`."""
    staging = Table(sink.spark, f"{sink.folder}/live_staging")
    quarantine = Table(sink.spark, f"{sink.folder}/live_quarantine")

    def append_batch(parsed: DataFrame, batch: Batch) -> None:
        make_batch_appender(quarantine)(bad_lines(parsed), batch)
        make_batch_appender(staging)(get_valid_events(parsed), batch)

    return LiveTable(
        staging.read, [sink.start("csv_ingest", parse_lines(lines), append_batch)]
    )


def deduplicate_events(feed: DataFrame, sink: Sink) -> LiveTable:
    """Append the first occurrence of each event to `distinct_events`, dropping duplicates however late they arrive."""
    events_table = Table(sink.spark, f"{sink.folder}/distinct_events")
    deduplicated = deduplicate_stream(feed.select(*EVENT_COLUMNS))
    return LiveTable(
        events_table.read,
        [
            sink.start(
                "distinct_events", deduplicated, make_batch_appender(events_table)
            )
        ],
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first micro-batch that contains it.

    `dropDuplicates` would shuffle every duplicate of a row to a single task, whereas an aggregation combines them
    map-side first. The aggregation re-emits a row each time it appears, so rows seen in earlier batches are dropped.
    """
    grouped = df.withColumn("_batch_time", current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
