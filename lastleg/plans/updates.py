"""Incremental updates from feed batches, and audits to run before loading them."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.maintenance import refresh
from lastleg.maintenance.incremental import OrderStates, merge_feed
from lastleg.maintenance.revisions import append_loads
from lastleg.maintenance.rewrite import backfill_month
from lastleg.reports import arrivals, reconciliation
from lastleg.sources.dataset import read_all_events, read_catalog, read_feed, read_log
from lastleg.sources.scratch import create_scratch_folder


def delivery_statistics_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the partner summary groups affected by each feed batch."""
    return _summary_after_loads(
        spark, data_dir, output or create_scratch_folder(spark), refresh.PARTNER_SUMMARY
    )


def requestor_statistics_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each feed batch into the requestor summary, handling late events that move an order to another month."""
    return _summary_after_loads(
        spark,
        data_dir,
        output or create_scratch_folder(spark),
        refresh.REQUESTOR_SUMMARY,
    )


def order_state_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into each order's current status, handling late, duplicate and out-of-order batches."""
    states = OrderStates(
        spark,
        f"{output or create_scratch_folder(spark)}/order_states",
        read_catalog(spark, data_dir),
    )
    return merge_feed(states, read_log(spark, data_dir), read_feed(spark, data_dir))


def month_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = 2025,
    month: int = 3,
) -> DataFrame:
    """Backfill one month of the partner summary with the feed's late events, leaving other months unchanged."""
    output = output or create_scratch_folder(spark)
    if not refresh.summary_table(spark, output, refresh.PARTNER_SUMMARY).exists():
        refresh.refresh_delivery_statistics(read_log(spark, data_dir), output)
    return backfill_month(read_all_events(spark, data_dir), output, year, month)


def requestor_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that the feed inserts, updates or deletes in the published requestor summary."""
    return reconciliation.requestor_restatements(
        read_log(spark, data_dir), read_feed(spark, data_dir)
    )


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order events, to decide when a day or month can be treated as final."""
    return arrivals.lateness_profile(read_feed(spark, data_dir))


def feed_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify feed events as new or as replays that would inflate the status totals."""
    return arrivals.replay_audit(read_log(spark, data_dir), read_feed(spark, data_dir))


def _summary_after_loads(
    spark: SparkSession, data_dir: str, output: str, summary_name: str
) -> DataFrame:
    refresh.load_staging(spark, None, output, read_log(spark, data_dir))
    append_loads(read_feed(spark, data_dir), output, [summary_name])
    return refresh.summary_table(spark, output, summary_name).read()
