"""Individual metrics from the two summaries, computed without a refresh. Spark prunes the unused columns."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.operators import partner_summary, requestor_summary
from lastleg.operators.stages import STAGES
from lastleg.plans.orders import order_facts
from lastleg.schema import PARTNER_KEY, REQUESTOR_KEY, STATUS_TOTALS
from lastleg.sources.dataset import read_log
from lastleg.sources.splits import with_enough_partitions


def _select_partner_metrics(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return partner_summary.delivery_statistics(read_log(spark, data_dir)).select(
        *PARTNER_KEY, *columns
    )


def _select_requestor_metrics(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    def compute_metrics(events: DataFrame) -> DataFrame:
        return requestor_summary.requestor_statistics(events).select(
            *REQUESTOR_KEY, *columns
        )

    return with_enough_partitions(read_log(spark, data_dir), compute_metrics)


def partner_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct order count per partner, PIN and month."""
    return partner_summary.partner_order_counts(read_log(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner summary's 14 status totals under the coded rules."""
    return _select_partner_metrics(spark, data_dir, *STATUS_TOTALS.values())


def stage_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner summary's four average stage durations under the coded rules."""
    return _select_partner_metrics(
        spark, data_dir, *(stage.summary_column for stage in STAGES)
    )


def requestor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placed, delivered, cancelled and failed orders per requestor and month."""
    total_columns = (
        "total_orders_placed",
        "total_delivered",
        "total_cancelled",
        "total_delivery_failed",
    )
    return _select_requestor_metrics(spark, data_dir, *total_columns)


def requestor_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation and failure rates per requestor and month, as percentages of orders placed."""
    return _select_requestor_metrics(
        spark, data_dir, "cancellation_rate", "failure_rate"
    )


def requestor_avg_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average delivery time in minutes per requestor and month."""
    return _select_requestor_metrics(spark, data_dir, "avg_time_to_deliver")


def value_frequencies(
    spark: SparkSession, data_dir: str, column: str = "pin_code"
) -> DataFrame:
    """Return the frequency distribution of an order fact column (PIN by default) per requestor and month."""
    return requestor_summary.value_frequencies(order_facts(spark, data_dir), column)


def most_used_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PIN with the most orders per requestor and month."""
    return requestor_summary.most_used_pin(order_facts(spark, data_dir))


def most_frequent_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner with the most deliveries per requestor and month."""
    return requestor_summary.most_frequent_partner(order_facts(spark, data_dir))


def orders_with_usual_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's PIN and its requestor's most used PIN, to identify orders placed outside the home area."""
    return requestor_summary.with_most_used_pin(order_facts(spark, data_dir))


def orders_with_usual_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delivering partner and its requestor's most frequent partner."""
    return requestor_summary.with_most_frequent_partner(order_facts(spark, data_dir))
