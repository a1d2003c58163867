"""Demand, supply and service levels by area."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.reports import areas, territories
from lastleg.sources.dataset import read_areas, read_log


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly orders, requestors and outcomes per PIN, with zone and city subtotals and a grand total."""
    return areas.rollup(read_log(spark, data_dir), read_areas(spark, data_dir))


def area_delivery_percentiles(
    spark: SparkSession, data_dir: str, promised_minutes: int = 45
) -> DataFrame:
    """Compute exact median and tail delivery times per PIN and month, and the orders that missed the promised time."""
    return areas.delivery_percentiles(read_log(spark, data_dir), promised_minutes)


def slow_delivery_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier deliveries that took far longer than usual for their PIN and distort the means."""
    return areas.slow_deliveries(read_log(spark, data_dir))


def area_demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand and the wait time for a partner per PIN, weekday and hour, to show peak periods."""
    return areas.demand_heatmap(read_log(spark, data_dir))


def area_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of orders per PIN, with a rolling 7-day window and a surge flag."""
    return areas.demand_trend(read_log(spark, data_dir))


def area_backlog_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently open orders per PIN and day, for fleet sizing."""
    return areas.backlog_peaks(read_log(spark, data_dir))


def area_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new orders with active partners per zone and hour, to find partner shortages."""
    return areas.supply_and_demand(
        read_log(spark, data_dir), read_areas(spark, data_dir)
    )


def service_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group PINs that are served by the same partners into dispatch territories."""
    return territories.service_territories(
        read_log(spark, data_dir), read_areas(spark, data_dir)
    )
