"""Monthly summary per requestor: orders, outcomes, rates, mean delivery time, and most frequent PIN and partner."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from lastleg.functions.numbers import (
    divide_half_up,
    rounded_ratio,
    scaled_int_to_decimal,
    sums,
)
from lastleg.operators.joins import join_lookup
from lastleg.operators.orders import order_facts, orders_with_deliverer
from lastleg.schema import REQUESTOR_KEY, REQUESTOR_STATISTICS, Rules
from lastleg.sources.declared import conform_to_schema
from lastleg.sources.scratch import materialize

# Delivery minutes have four decimal places and are summed as scaled integers.
_UNITS_PER_MINUTE = 10_000


def requestor_statistics(events: DataFrame, rules: Rules = Rules.CODED) -> DataFrame:
    """Build the requestor summary from an event log. Orders without any timestamp have no month and are excluded."""
    return summarise_orders(filter_dated(order_facts(events, rules)))


def filter_dated(df: DataFrame) -> DataFrame:
    """Filter order facts or summary rows to those with a non-null month."""
    return df.filter(col("month_of_order").isNotNull())


def summarise_orders(facts: DataFrame, signed: bool = False) -> DataFrame:
    """Summarise order facts by requestor and month, including null months.

    The first aggregation uses grouping sets to count each month's orders by PIN and by delivering partner. The
    second sums the totals and selects the most frequent PIN and partner. Both use map-side aggregation and there
    are no joins, so large accounts need no skew handling.

    If `signed` is true, a row with `sign` -1 retracts an otherwise identical row with `sign` 1.
    """
    metric_exprs = {
        "total_orders_placed": "int(order_id IS NOT NULL)",
        "total_delivered": "is_delivered",
        "total_cancelled": "is_cancelled",
        "total_delivery_failed": "is_failed",
        "timed": "int(minutes_to_deliver IS NOT NULL)",
        "time_units": f"bigint(minutes_to_deliver * {_UNITS_PER_MINUTE})",
    }
    dimensions = ["pin_code", "delivering_partner"]
    sum_exprs = {
        name: f"sign * {expr}" if signed else expr
        for name, expr in ({"order_count": "1"} | metric_exprs).items()
    }
    counts = facts.groupingSets(
        [[*REQUESTOR_KEY, dimension] for dimension in dimensions],
        *REQUESTOR_KEY,
        *dimensions,
    ).agg(F.expr("grouping(pin_code) = 0 AS by_pin"), *sums(**sum_exprs))
    totals = (
        counts.filter("order_count > 0")
        .groupBy(*REQUESTOR_KEY)
        .agg(
            *sums(**{name: f"if(by_pin, {name}, 0)" for name in metric_exprs}),
            most_frequent("pin_code", among="by_pin").alias("most_used_pin"),
            most_frequent(
                "delivering_partner", among="delivering_partner IS NOT NULL"
            ).alias("most_frequent_partner_id"),
        )
    )
    orders_placed = col("total_orders_placed")
    mean_hundredths = divide_half_up(
        col("time_units"), col("timed") * (_UNITS_PER_MINUTE // 100)
    )
    ratios = {
        "cancellation_rate": rounded_ratio(
            100 * col("total_cancelled"), orders_placed, 2
        ),
        "failure_rate": rounded_ratio(
            100 * col("total_delivery_failed"), orders_placed, 2
        ),
        "avg_time_to_deliver": scaled_int_to_decimal(mean_hundredths, 2),
    }
    return conform_to_schema(totals.withColumns(ratios), REQUESTOR_STATISTICS)


def most_frequent(value_col: str, among: str = "true") -> Column:
    """Return an aggregate for the value with the highest `order_count`. Ties go to the smallest value, nulls last."""
    return F.expr(
        f"min_by({value_col}, struct(-order_count, {value_col} IS NULL, {value_col})) FILTER (WHERE {among})"
    )


def value_frequencies(facts: DataFrame, value_col: str) -> DataFrame:
    """Count orders (not events) by requestor, month and `value_col`."""
    return facts.groupBy(*REQUESTOR_KEY, value_col).agg(
        F.count("*").alias("order_count")
    )


def most_used_pin(facts: DataFrame) -> DataFrame:
    """Return the PIN with the most orders per requestor and month. A null PIN counts as a value."""
    counts = value_frequencies(facts, "pin_code")
    return counts.groupBy(*REQUESTOR_KEY).agg(
        most_frequent("pin_code").alias("most_used_pin")
    )


def most_frequent_partner(facts: DataFrame) -> DataFrame:
    """Return the partner who delivered the most orders per requestor and month, omitting months without one."""
    counts = value_frequencies(orders_with_deliverer(facts), "delivering_partner")
    return counts.groupBy(*REQUESTOR_KEY).agg(
        most_frequent("delivering_partner").alias("most_frequent_partner_id")
    )


def with_most_used_pin(facts: DataFrame) -> DataFrame:
    """Return each order's PIN with `most_used_pin`, which is null for orders without a month."""
    orders = materialize(facts.select(*REQUESTOR_KEY, "order_id", "pin_code"))
    return join_lookup(orders, most_used_pin(filter_dated(orders)), REQUESTOR_KEY)


def with_most_frequent_partner(facts: DataFrame) -> DataFrame:
    """Return each order's delivering partner with `most_frequent_partner_id`, which is null if its month has none."""
    orders = materialize(facts.select(*REQUESTOR_KEY, "order_id", "delivering_partner"))
    return join_lookup(
        orders, most_frequent_partner(filter_dated(orders)), REQUESTOR_KEY
    )


def requestor_report(statistics: DataFrame) -> DataFrame:
    """Select the summary columns used in reports: all except the failed delivery count."""
    return statistics.drop("total_delivery_failed")


def top_requestors(statistics: DataFrame, count: int = 10) -> DataFrame:
    """Return the top requestor-months by descending order count. Ties are broken by requestor, then by date."""
    sort_keys = [
        desc("total_orders_placed"),
        "requestor_id",
        "year_of_order",
        "month_of_order",
    ]
    return requestor_report(statistics).orderBy(*sort_keys).limit(count)
