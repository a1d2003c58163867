"""Order milestones and the durations of the stages between them."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.operators import partner_summary, stages
from lastleg.sources.dataset import read_log


def order_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and PIN of each order's first pending event, which set the month and PIN of its stages."""
    return stages.order_anchors(read_log(spark, data_dir))


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps and partners of each order's five milestones."""
    return stages.order_milestones(read_log(spark, data_dir))


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed stage's duration in minutes, attributed to the partner who completed it."""
    return stages.stage_metrics(read_log(spark, data_dir))


def time_to_accept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes each order waited for a partner to accept it."""
    return stages.stage_metrics(read_log(spark, data_dir), [stages.ACCEPT])


def time_to_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes from first acceptance to pickup for each order."""
    return stages.stage_metrics(read_log(spark, data_dir), [stages.PICKUP])


def time_to_doorstep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes from pickup to doorstep arrival for each order."""
    return stages.stage_metrics(read_log(spark, data_dir), [stages.RIDE])


def time_to_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes from the first pending event to delivery. Intermediate milestones are not required."""
    return stages.stage_metrics(read_log(spark, data_dir), [stages.DELIVER])


def events_with_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner summary's event-to-stage join under the coded rules, for debugging inflated totals."""
    return partner_summary.events_with_stages(read_log(spark, data_dir))
