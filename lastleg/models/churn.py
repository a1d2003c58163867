"""Churn model: the probability that a recently active requestor places no order in the next four weeks.

To avoid leaking data from after the cutoff, training features are computed as of four weeks before it, so the
labels are fully observed by the cutoff.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, expr, lit, when

from lastleg.functions.clock import DAY, start_of_day, seconds_between
from lastleg.functions.status import event_time_if_status
from lastleg.models.regression import LinkFunction, fit_weights, weighted_sum
from lastleg.operators.events import events_before
from lastleg.operators.orders import placed_orders
from lastleg.schema import Status
from lastleg.sources.scratch import materialize

RECENT_DAYS = 56
HORIZON_DAYS = 28

# Requestor features, as SQL aggregates over recent orders. `age` is the order's age in days.
_FEATURES = {
    "frequency": "ln(count(age))",
    "momentum": "ln(1 + sum(exp(-age / 14)))",
    "idleness": "sqrt(min(age))",
    "missed_orders": "ln(1 + min(age) * count(age) / (max(age) - min(age) + 14))",
    "mishap_share": "count_if(had_mishap) / (count(age) + 2)",
}


def train(events: DataFrame, cutoff: date) -> DataFrame:
    """Train on events before the cutoff and return the model as a single row of feature weights."""
    features = _requestor_features(
        events_before(events, cutoff), cutoff - timedelta(days=HORIZON_DAYS)
    )
    train_df = materialize(
        features.select(*_FEATURES, col("churned").cast("double").alias("label"))
    )
    weights = fit_weights(train_df, list(_FEATURES), LinkFunction.LOGIT)
    return events.sparkSession.range(1).select(
        [lit(weight).alias(name) for name, weight in weights.items()]
    )


def score(events: DataFrame, model: DataFrame, as_of: date) -> DataFrame:
    """Return the churn `risk` of each recently active requestor at `as_of`, with the outcome observed so far."""
    risk = LinkFunction.LOGIT.to_mean(weighted_sum(model.first().asDict()))
    return _requestor_features(events, as_of).select(
        "requestor_id", "recent_orders", "churned", risk.alias("risk")
    )


def _requestor_features(events: DataFrame, as_of: date) -> DataFrame:
    as_of_ts = start_of_day(as_of)
    days_ago = seconds_between("placed_at", as_of_ts) / DAY
    is_past = col("placed_at") < as_of_ts
    return (
        placed_orders(
            events,
            mishap_at=F.min(
                event_time_if_status(Status.Cancelled, Status.DeliveryFailed)
            ),
        )
        .filter((days_ago <= RECENT_DAYS) & (days_ago > -HORIZON_DAYS))
        .withColumns(
            {"age": when(is_past, days_ago), "had_mishap": col("mishap_at") < as_of_ts}
        )
        .groupBy("requestor_id")
        .agg(
            count_if(is_past).alias("recent_orders"),
            bool_and(is_past).alias("churned"),
            *(expr(feature).alias(name) for name, feature in _FEATURES.items()),
        )
        .filter(col("recent_orders") > 0)
    )
