"""Requestor behaviour and retention reports."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.reports import requestors
from lastleg.sources.dataset import read_log


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where a requestor's deliveries repeatedly fail, with metrics to attribute this to the area or a partner."""
    return requestors.failure_hotspots(read_log(spark, data_dir))


def home_area_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requestors by most used PIN and month, including how many move between PINs."""
    return requestors.home_area_demand(read_log(spark, data_dir))


def requestor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly requestor retention, with cohorts defined by the month of the first order."""
    return requestors.cohort_retention(read_log(spark, data_dir))


def requestor_recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requestor from 1 to 5 on order recency and frequency."""
    return requestors.recency_and_frequency(read_log(spark, data_dir))


def reorder_after_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time to reorder after a delivered, cancelled or returned order."""
    return requestors.reorder_after_outcome(read_log(spark, data_dir))


def requestor_trailing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, count the requestor's orders, cancellations and failures over the preceding 30 days."""
    return requestors.trailing_history(read_log(spark, data_dir))
