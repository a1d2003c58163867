"""Predict an order's delivery time in minutes at the time it is placed.

The model is fitted on log duration. Its prediction is therefore close to the median, which is the best ETA to
quote, and is robust to outliers that take hours.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, greatest, hour, lit, log, weekday

from lastleg.functions.clock import MINUTE, day_of, start_of_day
from lastleg.models.factors import FactorModel
from lastleg.models.regression import LinkFunction
from lastleg.operators.events import events_before
from lastleg.operators.funnel import PENDING, find_milestones
from lastleg.operators.stages import DELIVER

_MODEL = FactorModel(
    {"pin_code": 3, "hour_of_day": 20, "week_day": 200}, LinkFunction.IDENTITY
)


def train(events: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders delivered before the cutoff."""
    delivered = _orders(events_before(events, cutoff)).filter(
        col("actual_minutes").isNotNull()
    )
    return _MODEL.fit(
        delivered.withColumn("label", log(greatest("actual_minutes", lit(1.0))))
    )


def score(events: DataFrame, model: DataFrame, since: date) -> DataFrame:
    """Return predicted minutes, and actual minutes where known, for orders with `pending_at` on or after `since`."""
    orders = _orders(events).filter(col("pending_at") >= start_of_day(since))
    return _MODEL.predict(orders, model, "log_minutes").select(
        "order_id",
        "pending_at",
        "actual_minutes",
        exp("log_minutes").alias("predicted_minutes"),
    )


def _orders(events: DataFrame) -> DataFrame:
    return find_milestones(events, DELIVER.funnel).select(
        "order_id",
        PENDING.pin,
        PENDING.time.alias("pending_at"),
        hour(PENDING.time).alias("hour_of_day"),
        weekday(day_of(PENDING.time)).alias("week_day"),
        (DELIVER.seconds / MINUTE).alias("actual_minutes"),
    )
