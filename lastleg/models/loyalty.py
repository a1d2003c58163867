"""Estimate the effect of each extra minute spent waiting for a partner on future orders.

Orders are stratified by PIN, hour of day and the requestor's prior order frequency. Wait time is assumed to be
random within a stratum, so the slope of future orders on wait time estimates its causal effect. The model is a
least squares regression with one fixed effect per stratum. It controls only for order frequency before each order,
since later frequency may itself be affected by the wait.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    hour,
    length,
    lit,
    sqrt,
    try_divide,
    when,
)

from lastleg.functions.clock import DAY, MINUTE, add_seconds, seconds_between
from lastleg.operators.events import find_hot_requestors, requestor_events, timed_events
from lastleg.operators.funnel import ANSWERED, PENDING, reduce_with_milestones
from lastleg.operators.joins import join_lookup
from lastleg.operators.orders import ORDER_KEY
from lastleg.operators.sequence import running_sum, scan
from lastleg.sources.scratch import materialize

_STRATUM = ["pin_code", "hour_of_day", "habit"]
_Z_SCORE_95 = 1.96


def wait_effect(events: DataFrame, days: int = 28) -> DataFrame:
    """Estimate the change in a requestor's order count over the next `days` days per minute of wait time.

    Returns one row per order frequency bucket, identified by its lower bound on orders in the previous `days` days
    (`prior_orders_from`), plus an overall row where that column is null. `raw_effect` is the unadjusted slope. The
    standard error is clustered by requestor, and `effect_low` and `effect_high` bound the 95% confidence interval.
    """
    orders = materialize(waits_and_future_orders(events, days))
    strata = orders.groupBy(*_STRATUM).agg(
        avg("wait").alias("usual_wait"), avg("future").alias("usual_future")
    )
    wait = col("wait")
    future_orders = col("future")
    demeaned_wait = wait - col("usual_wait")
    demeaned_future_orders = future_orders - col("usual_future")
    # Variance grows with the order count. Without this weight, a shared account would dominate the estimate.
    weight = 1 / (1 + col("usual_future"))
    regression_terms = {
        "n": lit(1),
        "x": wait,
        "y": future_orders,
        "xx": wait * wait,
        "xy": wait * future_orders,
        "spread": weight * demeaned_wait * demeaned_wait,
        "pull": weight * demeaned_wait * demeaned_future_orders,
    }
    requestor_sums = (
        join_lookup(orders, strata, _STRATUM)
        .groupingSets(
            [["requestor_id", "habit"], ["requestor_id"]], "requestor_id", "habit"
        )
        .agg(*(F.sum(term).alias(name) for name, term in regression_terms.items()))
    )
    estimates = requestor_sums.groupBy(col("habit").alias("prior_orders_from")).agg(
        F.sum("n").alias("order_count"),
        count("*").alias("requestors"),
        expr("sum(x) / sum(n) AS mean_wait_minutes"),
        expr("sum(y) / sum(n) AS mean_future_orders"),
        _slope(
            "sum(xy) - sum(x) * sum(y) / sum(n)", "sum(xx) - sum(x) * sum(x) / sum(n)"
        ).alias("raw_effect"),
        _slope("sum(pull)", "sum(spread)").alias("effect"),
        _clustered_standard_error().alias("standard_error"),
    )
    margin = _Z_SCORE_95 * col("standard_error")
    return estimates.withColumns(
        {"effect_low": col("effect") - margin, "effect_high": col("effect") + margin}
    )


def waits_and_future_orders(events: DataFrame, days: int) -> DataFrame:
    """Return the stratum, `wait` in minutes and `future` order count for each answered order.

    Only orders with at least `days` days of log coverage both before and after them are included.
    """
    milestone_columns = {
        "anchor_pin": PENDING.pin,
        "wait": seconds_between(PENDING.time, ANSWERED.time) / MINUTE,
    }

    def aggregate_orders(events: DataFrame) -> DataFrame:
        orders = requestor_events(events).groupBy(*ORDER_KEY, *milestone_columns)
        return orders.agg(F.min("event_ts").alias("placed_at")).drop("order_id")

    funnel = [PENDING, ANSWERED]
    orders = materialize(
        reduce_with_milestones(
            timed_events(events),
            funnel,
            milestone_columns,
            aggregate_orders,
            ["requestor_id"],
        )
    )
    window_seconds = days * DAY
    # An order counts as future for `days` days before it is placed, and as prior for `days` days after. Each tuple is
    # (offset in seconds, future count delta, prior count delta). The last one reads both counts at the order's time.
    deltas = [
        (-window_seconds, 1, 0),
        (0, -1, 0),
        (1, 0, 1),
        (window_seconds + 1, 0, -1),
        (0, 0, 0),
    ]
    delta_rows = orders.selectExpr(
        "*", f"inline(array({', '.join(map(str, deltas))})) AS (shift, future, prior)"
    )
    delta_rows = delta_rows.withColumns(
        {
            "moment": add_seconds("placed_at", col("shift")),
            "is_reading": expr("future = 0 AND prior = 0"),
        }
    )
    running_counts = {name: running_sum(col(name)) for name in ("future", "prior")}
    min_ts, max_ts = (
        orders.agg(agg_func("placed_at")).scalar() for agg_func in (F.min, F.max)
    )
    has_full_window = col("placed_at").between(
        add_seconds(min_ts, window_seconds), add_seconds(max_ts, -window_seconds)
    )
    frequency_bucket = (
        when(col("prior") > 0, F.pow(2, length(F.bin("prior")) - 1))
        .otherwise(0)
        .cast("long")
    )
    return (
        scan(
            delta_rows,
            ["requestor_id"],
            ["moment", "is_reading"],
            find_hot_requestors(events),
            **running_counts,
        )
        .filter(col("is_reading") & col("wait").isNotNull() & has_full_window)
        .select(
            "requestor_id",
            col("anchor_pin").alias("pin_code"),
            hour("placed_at").alias("hour_of_day"),
            frequency_bucket.alias("habit"),
            "wait",
            "future",
        )
    )


def _slope(numerator: str, denominator: str) -> Column:
    """Return the regression slope, or null if the wait time variance is zero within floating-point tolerance."""
    return expr(
        f"CASE WHEN {denominator} > 1e-9 THEN ({numerator}) / ({denominator}) END"
    )


def _clustered_standard_error() -> Column:
    """Return the standard error clustered by requestor: `sqrt(sum((pull - effect * spread)^2)) / sum(spread)`."""
    effect = _slope("sum(pull)", "sum(spread)")
    s_xy, s_xx = col("pull"), col("spread")
    sum_of_squares = (
        F.sum(s_xy * s_xy)
        - 2 * effect * F.sum(s_xy * s_xx)
        + effect * effect * F.sum(s_xx * s_xx)
    )
    return when(count("*") > 1, try_divide(sqrt(F.abs(sum_of_squares)), F.sum(s_xx)))
