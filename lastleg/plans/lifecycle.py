"""Order lifecycle and status transition reports."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.reports import lifecycle, outcomes, waiting
from lastleg.sources.dataset import (
    read_allowed_transitions,
    read_areas,
    read_catalog,
    read_log,
)
from lastleg.sources.scratch import create_scratch_folder
from lastleg.sources.table import overwrite_table


def order_status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each order's status intervals to a history table for point-in-time lookups."""
    history = lifecycle.status_history(
        read_log(spark, data_dir), read_catalog(spark, data_dir)
    )
    return overwrite_table(
        history, f"{output or create_scratch_folder(spark)}/order_status_history"
    )


def open_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open orders by status at the end of each day, to show where the backlog builds up."""
    return lifecycle.open_orders_by_day(
        read_log(spark, data_dir), read_catalog(spark, data_dir)
    )


def lifecycle_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid status transitions and orders with an invalid initial or final status."""
    allowed_transitions = read_allowed_transitions(spark, data_dir)
    return lifecycle.lifecycle_violations(
        read_log(spark, data_dir), read_catalog(spark, data_dir), allowed_transitions
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of each status transition."""
    return lifecycle.status_transitions(
        read_log(spark, data_dir), read_catalog(spark, data_dir)
    )


def order_path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct end-to-end status sequences, from the normal path to one-off variants."""
    return lifecycle.path_variants(
        read_log(spark, data_dir), read_catalog(spark, data_dir)
    )


def normal_path_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and drop-off for the eight steps of the normal path, per PIN and month."""
    return outcomes.normal_path_funnel(read_log(spark, data_dir))


def failed_delivery_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each failed delivery to its end: delivered after all, back at the store, or unaccounted for."""
    return outcomes.failed_delivery_returns(read_log(spark, data_dir))


def order_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventual delivery or cancellation per PIN and open status."""
    return outcomes.outcome_odds(
        read_log(spark, data_dir), read_catalog(spark, data_dir)
    )


def cancellation_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cancellations by wait time for a partner, to show whether they increase with longer waits."""
    return waiting.cancellation_by_wait(read_log(spark, data_dir))


def acceptance_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a survival curve per city: the probability that an order is still unassigned after each minute."""
    return waiting.acceptance_survival(
        read_log(spark, data_dir), read_areas(spark, data_dir)
    )
