"""Order facts (one row per order) that feed the requestor summary, in full and as individual projections."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.operators import orders
from lastleg.sources.dataset import read_log

_ORDER_KEY_COLUMNS = ("requestor_id", "order_id")


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's month, PIN, outcome flags, delivering partner and delivery time."""
    return orders.order_facts(read_log(spark, data_dir))


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month of each order's first event and the order's minimum PIN."""
    return order_facts(spark, data_dir).select(
        *_ORDER_KEY_COLUMNS, "month_of_order", "year_of_order", "pin_code"
    )


def order_outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each order was ever delivered, cancelled or failed. The flags are not mutually exclusive."""
    return order_facts(spark, data_dir).select(
        *_ORDER_KEY_COLUMNS, "is_delivered", "is_cancelled", "is_failed"
    )


def delivering_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delivering partner, defined as the maximum partner ID among its delivery events."""
    return order_facts(spark, data_dir).select(
        *_ORDER_KEY_COLUMNS, "delivering_partner"
    )


def order_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes from each order's first pending event to its last delivery event. May be negative."""
    return order_facts(spark, data_dir).select(
        *_ORDER_KEY_COLUMNS, "minutes_to_deliver"
    )


def orders_with_deliverer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts for orders with a known delivering partner."""
    return orders.orders_with_deliverer(order_facts(spark, data_dir))


def order_open_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes between each order's first and last events."""
    return orders.order_spans(read_log(spark, data_dir))


def published_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-null delivery time and its published value, which has two decimal places."""
    return orders.published_delivery_times(order_facts(spark, data_dir))
