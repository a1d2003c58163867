"""Approximate aggregations that use a small, fixed amount of memory regardless of log size."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.reports import estimates
from lastleg.sources.dataset import read_log
from lastleg.sources.scratch import create_scratch_folder
from lastleg.sources.table import overwrite_table


def approx_area_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct orders, requestors and partners per PIN and month, rolled up from stored sketches."""
    sketches = estimates.reach_sketches(read_log(spark, data_dir))
    return estimates.reach_from_sketches(
        overwrite_table(
            sketches, f"{output or create_scratch_folder(spark)}/reach_sketches"
        )
    )


def approx_active_requestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-day, 7-day and 28-day active requestors for each day."""
    return estimates.active_requestors(read_log(spark, data_dir))


def approx_stage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet-wide median and tail quantiles of each stage's duration per month."""
    return estimates.stage_quantiles(read_log(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among requestors, partners and PINs, such as a shared guest account."""
    return estimates.heavy_hitters(
        read_log(spark, data_dir), ["requestor_id", "partner_id", "pin_code"]
    )
