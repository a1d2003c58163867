"""Anomaly scoring for order timelines, to detect falsified status updates and faulty apps.

The model is a Markov chain with durations: for each status, the frequency of each next status by duration bucket.
A transition's surprisal is measured in bits relative to the most frequent transition from the same status. The
start and end of an order also count as transitions. Orders with no timestamped, known status have no timeline to
score; the integrity audit reports those.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    lit,
    log2,
    max_by,
    struct,
    when,
)

from lastleg.functions.clock import seconds_between
from lastleg.operators.events import find_hot_orders
from lastleg.operators.joins import join_lookup
from lastleg.operators.sequence import next_value, position, previous
from lastleg.operators.steps import order_steps

START, END = "(start)", "(end)"

_TRANSITION_BAND_KEY = ["from_status", "to_status", "time_band"]
# Surprisal up to this many bits is treated as normal variation and does not contribute to the score.
_COMMON_SURPRISAL_BITS = 5


def order_transitions(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each order's status transitions with their duration in `seconds` and its log2 bucket, `time_band`."""
    window_exprs = {
        "before": previous("status_name"),
        "since": previous("event_ts"),
        "until": next_value("event_ts"),
    }
    steps = order_steps(
        events, catalog, find_hot_orders(events), step_no=position(), **window_exprs
    )

    def make_transition(source: Column, target: Column, seconds: Column) -> Column:
        return struct(
            source.alias("from_status"),
            target.alias("to_status"),
            seconds.alias("seconds"),
        )

    incoming = make_transition(
        coalesce("before", lit(START)),
        col("status_name"),
        seconds_between("since", "event_ts"),
    )
    terminal = make_transition(col("status_name"), lit(END), lit(None).cast("long"))
    transitions = when(col("until").isNull(), array(incoming, terminal)).otherwise(
        array(incoming)
    )
    band = floor(log2(col("seconds") + 1))
    return steps.select("order_id", "step_no", inline(transitions)).withColumn(
        "time_band", band
    )


def train(transitions: DataFrame) -> DataFrame:
    """Compute the surprisal (`surprise`) and its dominant `reason` for each transition and time band."""
    # Smooth counts across adjacent bands so that a duration just past a band boundary does not look anomalous.
    smoothing_kernel = "stack(3, -1, 0.25D, 0, 0.5D, 1, 0.25D) AS (offset, share)"
    smoothed_counts = (
        transitions.groupBy(*_TRANSITION_BAND_KEY)
        .count()
        .selectExpr("*", smoothing_kernel)
        .withColumn("time_band", col("time_band") + col("offset"))
        .groupBy(*_TRANSITION_BAND_KEY)
        .agg(F.sum(col("count") * col("share")).alias("moves"))
    )
    by_source = Window.partitionBy("from_status")
    by_transition = Window.partitionBy("from_status", "to_status")
    surprisal = log2(F.max("moves").over(by_source) / col("moves"))
    timing_surprisal = log2(F.max("moves").over(by_transition) / col("moves"))
    modal_band = max_by("time_band", struct("moves", "time_band")).over(by_transition)
    reason = (
        when(2 * timing_surprisal <= surprisal, "rare_move")
        .when(col("time_band") < modal_band, "too_fast")
        .otherwise("too_slow")
    )
    return smoothed_counts.withColumns({"surprise": surprisal, "reason": reason})


def score(transitions: DataFrame, model: DataFrame) -> DataFrame:
    """Return each order's `anomaly_score` (0 for a normal order) and its most anomalous transition with the reason.

    The score sums each transition's surprisal in excess of `_COMMON_SURPRISAL_BITS`. Transitions unseen in training
    get the model's maximum surprisal plus one bit.
    """
    unseen_surprisal = coalesce(model.agg(F.max("surprise")).scalar(), lit(0.0)) + 1
    excess = greatest(
        coalesce("surprise", unseen_surprisal) - _COMMON_SURPRISAL_BITS, lit(0.0)
    )
    reason = coalesce("reason", lit("unseen_move")).alias("reason")
    anomaly = when(
        col("excess") > 0,
        struct("excess", reason, "from_status", "to_status", "seconds"),
    )
    return (
        join_lookup(transitions, model, _TRANSITION_BAND_KEY)
        .withColumn("excess", excess)
        .filter((col("excess") > 0) | (col("to_status") == END))
        .groupBy("order_id")
        .agg(
            F.max("step_no").alias("step_count"),
            F.sum("excess").alias("anomaly_score"),
            F.max(anomaly).alias("oddest"),
        )
        .select("order_id", "step_count", "anomaly_score", "oddest.*")
        .drop("excess")
    )
