"""Partner performance and network analysis."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.reports import networks, partners
from lastleg.sources.dataset import read_areas, read_log


def partner_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order handover between partners and the resulting delay."""
    return partners.handovers(read_log(spark, data_dir))


def partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's monthly reliability, peer ranking and month-over-month change."""
    return partners.scorecard(read_log(spark, data_dir))


def partner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five partners with the lowest average delivery time per city and month."""
    return partners.leaderboard(read_log(spark, data_dir), read_areas(spark, data_dir))


def partner_overlapping_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of orders carried concurrently by the same partner."""
    return partners.overlapping_orders(read_log(spark, data_dir))


def partner_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's daily busy time, with overlapping intervals merged, and peak concurrent orders."""
    return partners.busy_time(read_log(spark, data_dir))


def failure_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of requestors and partners connected by repeated failed deliveries, which may indicate fraud."""
    return networks.failure_rings(read_log(spark, data_dir))


def partner_handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank partners by how much the fleet relies on them to take over other partners' orders."""
    return networks.handover_rank(read_log(spark, data_dir))


def partner_adjusted_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's ride time, controlling for the PINs they serve."""
    return networks.adjusted_pace(read_log(spark, data_dir))
