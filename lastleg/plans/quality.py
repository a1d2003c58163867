"""Data quality checks on the event log, and reconciliation of the summaries against it."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.operators import keys
from lastleg.operators.orders import order_facts
from lastleg.operators.requestor_summary import summarise_orders
from lastleg.reports import quality, reconciliation
from lastleg.schema import EVENT_KEY, REQUESTOR_KEY
from lastleg.sources.dataset import read_catalog, read_log
from lastleg.sources.scratch import materialize
from lastleg.sources.splits import small_shuffle_reads


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the event log, as a data quality check before a refresh."""
    return quality.column_profile(read_log(spark, data_dir))


def summary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key violations in the requestor summary that would fail a strict refresh."""
    events = read_log(spark, data_dir)
    with small_shuffle_reads(events):
        summary = summarise_orders(order_facts(events))
        return keys.key_violations(
            materialize(summary.select(*REQUESTOR_KEY)), REQUESTOR_KEY
        )


def requestor_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requestors whose undated orders would violate the requestor summary's primary key."""
    return quality.undated_requestor_orders(read_log(spark, data_dir))


def event_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete or duplicate event keys (order, status, timestamp)."""
    return keys.key_violations(read_log(spark, data_dir), EVENT_KEY)


def declared_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that are too long for a database that enforces the declared column widths."""
    return quality.overlong_ids(read_log(spark, data_dir))


def id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case or whitespace variants of a more frequent ID, which split one partner or requestor across keys."""
    return quality.id_variants(read_log(spark, data_dir))


def stuck_apps(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Find statuses that an app sent repeatedly for the same order. Each repeat inflates a status total."""
    return quality.repeated_statuses(read_log(spark, data_dir), min_rows)


def status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw status spelling to its canonical status, to identify spellings that no total counts."""
    return quality.status_spellings(
        read_log(spark, data_dir), read_catalog(spark, data_dir)
    )


def order_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose events are inconsistent or lack data that the summaries rely on."""
    return quality.order_integrity(read_log(spark, data_dir))


def delivery_statistics_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-group differences in the partner summary between the coded and documented rules."""
    return reconciliation.compare_rules(read_log(spark, data_dir))


def delivery_time_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose delivery time differs between the two summaries."""
    return reconciliation.delivery_time_disagreements(read_log(spark, data_dir))


def lost_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed stages whose duration the coded rules exclude from the partner summary, with the reason."""
    return reconciliation.lost_stages(read_log(spark, data_dir))
