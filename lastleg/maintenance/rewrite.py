"""Maintenance rewrites: monthly backfill of the partner summary and event log compaction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from lastleg.functions.clock import start_of_day, month_start
from lastleg.functions.status import has_status
from lastleg.maintenance.refresh import publish_partners
from lastleg.operators.events import order_events, with_catalog_entry, with_status
from lastleg.operators.funnel import PENDING
from lastleg.operators.hot_keys import HotKeys
from lastleg.operators.joins import filter_by_keys
from lastleg.operators.partner_summary import delivery_statistics
from lastleg.operators.stages import STAGES
from lastleg.schema import EVENT_COLUMNS, Rules
from lastleg.sources.scratch import materialize, scratch_scope
from lastleg.sources.table import Table

_EVENTS_PER_TASK = 500_000


def backfill_month(events: DataFrame, output: str, year: int, month: int) -> DataFrame:
    """Recompute one month of the stored partner summary using `Rules.CODED` and return the full table.

    Partitions for other months are left untouched.
    """
    with scratch_scope():
        summary = delivery_statistics(
            materialize(events_for_backfill(events, year, month)), Rules.CODED
        )
        month_summary = summary.filter(
            (col("year_of_order") == year) & (col("month_of_order") == month)
        )
        return publish_partners(
            month_summary, output, Rules.CODED, months=[year * 100 + month]
        ).rows


def events_for_backfill(events: DataFrame, year: int, month: int) -> DataFrame:
    """Return the month's events, plus events from other months that can affect the stages of the same orders.

    A stage is attributed to the month of its anchor event, so earlier events are needed only if they could be an
    anchor, and later events only if they could end a stage.
    """
    start = start_of_day(date(year, month, 1))
    end = start_of_day(date(year + month // 12, month % 12 + 1, 1))
    is_earlier = col("event_ts") < start
    is_later = col("event_ts") >= end
    in_month = events.filter(~is_earlier & ~is_later)
    ends_stage = has_status(
        *(status for stage in STAGES for status in stage.end.statuses)
    )
    out_of_month = with_status(events).filter(
        is_earlier & has_status(*PENDING.statuses) | is_later & ends_stage
    )
    return in_month.unionByName(
        filter_by_keys(
            out_of_month.drop("status"), order_events(in_month).select("order_id")
        )
    )


def compact_log(events: DataFrame, catalog: DataFrame, output: str) -> DataFrame:
    """Write the deduplicated events with a `copies` count, partitioned by month (including a null partition).

    Known statuses are first normalized to their catalog names. The new table replaces the old one only if the sum
    of `copies` matches the input row count.

    Events are shuffled once, range-partitioned by time. This co-locates duplicates, limits the months each task writes,
    and keeps an order's events adjacent so they compress well. Events of hot orders are pre-aggregated.
    """

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*EVENT_COLUMNS).agg(F.sum("copies").alias("copies"))

    input_count = events.count()
    cleaned = with_catalog_entry(events, catalog).withColumn(
        "order_status", coalesce("status_name", "order_status")
    )
    with_copies = cleaned.selectExpr(*EVENT_COLUMNS, "1L AS copies")
    preaggregated = HotKeys.find(events, "order_id").route(
        with_copies, ordinary=lambda df: df, hot=merge_duplicates
    )
    range_columns = dict.fromkeys(["event_ts", *EVENT_COLUMNS])
    deduped = merge_duplicates(
        preaggregated.repartitionByRange(
            input_count // _EVENTS_PER_TASK + 1, *range_columns
        )
    )

    def reconcile(written: DataFrame) -> None:
        total_copies = written.agg(F.sum("copies")).first()[0] or 0
        if total_copies != input_count:
            raise RuntimeError(
                f"the compacted log accounts for {total_copies} of {input_count} events"
            )

    table = Table(
        events.sparkSession, f"{output}/compact_log", partition_by=["event_month"]
    )
    table.replace(
        deduped.withColumn("event_month", month_start("event_ts")),
        audit=reconcile,
        rebalance=False,
    )
    return table.read()
