"""Forecast daily orders per PIN as a smoothed level times weekly seasonality.

Weights decay exponentially with age. Seasonality for PINs with few orders is shrunk towards the global seasonality.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    try_divide,
    weekday,
    when,
)

from lastleg.operators.events import events_before
from lastleg.reports.areas import daily_orders
from lastleg.sources.scratch import materialize

_DAYS_PER_WEEK = 7
# Order count on a weekday at which a PIN's own seasonality and the global seasonality have equal weight.
_SEASONALITY_PRIOR = 100
# A low-volume PIN was probably open before its first order. Assume up to this many days, fewer for busier PINs.
_WARMUP_DAYS = 21


def train(events: DataFrame, cutoff: date, half_life_days: float = 28) -> DataFrame:
    """Estimate `forecast_orders` per PIN and `week_day` from events before the cutoff."""
    weekday_stats = materialize(
        _weighted_weekdays(
            daily_orders(events_before(events, cutoff)), cutoff, half_life_days
        )
    )
    orders, days = col("orders"), col("days")
    global_rates = weekday_stats.groupBy("week_day").agg(
        try_divide(F.sum(orders) + 1, F.sum(days)).alias("pattern")
    )
    # If the log covers less than a week, fall back to the overall mean for unobserved weekdays.
    seasonality = coalesce(
        "pattern", weekday_stats.agg(F.sum(orders) / F.sum(days)).scalar()
    )
    by_pin = Window.partitionBy("pin_code")
    level = try_divide(
        F.sum(orders).over(by_pin), F.sum(col("pattern") * days).over(by_pin)
    )
    expected = coalesce(level * col("pattern"), lit(0.0))
    pin_adjustment = (orders + _SEASONALITY_PRIOR) / (
        expected * days + _SEASONALITY_PRIOR
    )
    with_seasonality = weekday_stats.join(global_rates, "week_day").withColumn(
        "pattern", seasonality
    )
    return with_seasonality.select(
        "pin_code", "week_day", (expected * pin_adjustment).alias("forecast_orders")
    )


def _weighted_weekdays(
    daily: DataFrame, cutoff: date, half_life_days: float
) -> DataFrame:
    """Return the exponentially weighted order count (`orders`) and exposure (`days`) per PIN and weekday."""
    decay = 0.5 ** (1 / half_life_days)
    last_day = date_sub(lit(cutoff), 1)
    daily = materialize(daily.withColumn("age", datediff(last_day, "order_day")))
    weighted = col("order_count") * F.pow(decay, "age")
    weekday_sums = [
        F.sum(when(col("age") % _DAYS_PER_WEEK == age, weighted).otherwise(0))
        for age in range(_DAYS_PER_WEEK)
    ]
    warmup = floor(_WARMUP_DAYS * least(lit(1), _DAYS_PER_WEEK / F.sum("order_count")))
    pins = daily.groupBy("pin_code").agg(
        (F.max("age") + warmup).alias("pin_age"), array(weekday_sums).alias("sums")
    )
    pin_weekdays = pins.select(
        "pin_code", "pin_age", posexplode("sums").alias("least_age", "orders")
    )
    # A weekday's weights form a geometric series, back to the later of the PIN's opening and the start of the log.
    max_age = least("pin_age", daily.agg(F.max("age")).scalar())
    weeks = floor((max_age - col("least_age")) / _DAYS_PER_WEEK) + 1
    days = (
        F.pow(decay, "least_age")
        * (1 - F.pow(decay**_DAYS_PER_WEEK, weeks))
        / (1 - decay**_DAYS_PER_WEEK)
    )
    week_day = weekday(date_sub(last_day, "least_age"))
    return pin_weekdays.select(
        "pin_code", week_day.alias("week_day"), "orders", days.alias("days")
    )


def score(
    events: DataFrame, model: DataFrame, since: date, horizon_days: int = 14
) -> DataFrame:
    """Return daily forecasts and actuals to date for each PIN in the model, for `horizon_days` starting at `since`."""
    forecast_dates = sequence(lit(since), date_add(lit(since), horizon_days - 1))
    return (
        model.withColumn("order_day", explode(forecast_dates))
        .filter(weekday("order_day") == col("week_day"))
        .join(
            daily_orders(events).filter(col("order_day") >= since),
            ["pin_code", "order_day"],
            "left",
        )
        .select(
            "pin_code",
            "order_day",
            coalesce("order_count", lit(0)).alias("actual_orders"),
            "forecast_orders",
        )
    )
