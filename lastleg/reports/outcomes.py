"""Order funnel conversion and outcome reports."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from lastleg.functions.clock import month_start, seconds_between
from lastleg.functions.numbers import indicator
from lastleg.operators.events import apply_per_order, order_events
from lastleg.operators.funnel import PENDING, Milestone, find_milestones
from lastleg.operators.hot_keys import HotKeys
from lastleg.operators.sequence import next_value, running_sum
from lastleg.operators.steps import order_steps
from lastleg.schema import NORMAL_PATH, Status


def normal_path_funnel(events: DataFrame) -> DataFrame:
    """Compute order count, conversion and mean duration for the eight sequential funnel steps per PIN and month."""
    funnel = [PENDING]
    for status in NORMAL_PATH[1:]:
        funnel.append(Milestone(f"step_{status.value}", (status,), gate=funnel[-1]))
    null_double = lit(None).cast("double")
    step_metrics = [
        struct(
            lit(step_no).alias("step_no"),
            count(step.name).alias("reached"),
            (
                try_divide(count(step.name), count(step.gate.name))
                if step.gate
                else null_double
            ).alias("conversion"),
            (
                avg(seconds_between(step.gate.time, step.time))
                if step.gate
                else null_double
            ).alias("mean_seconds"),
        )
        for step_no, step in enumerate(funnel, start=1)
    ]
    return (
        find_milestones(events, funnel)
        .groupBy(
            PENDING.pin.alias("pin_code"),
            month_start(PENDING.time).alias("order_month"),
        )
        .agg(array(*step_metrics).alias("steps"))
        .select("pin_code", "order_month", inline("steps"))
    )


def failed_delivery_returns(events: DataFrame) -> DataFrame:
    """Report the outcome of each order's first failed delivery and the time to redelivery or return."""
    failed = Milestone("failed", (Status.DeliveryFailed,))
    returning = Milestone("returning", (Status.ReturningtoStore,), failed)
    returned = Milestone("returned", (Status.Returned,), failed)
    redelivered = Milestone("redelivered", (Status.Delivered,), failed)
    funnel = [failed, returning, returned, redelivered]
    outcomes = [
        when(step.is_reached, step.name) for step in (redelivered, returned, returning)
    ]
    return find_milestones(events, funnel).select(
        "order_id",
        failed.partner,
        *(step.time.alias(f"{step.name}_at") for step in funnel),
        coalesce(*outcomes, lit("unresolved")).alias("outcome"),
        seconds_between(failed.time, coalesce(redelivered.time, returned.time)).alias(
            "resolution_seconds"
        ),
    )


def outcome_odds(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate delivery and cancellation probabilities per PIN and open status with an absorbing Markov chain.

    Spark reduces the log to at most a couple of hundred transition counts per PIN. Each chain is solved in a task.
    """
    return (
        apply_per_order(events, partial(_transitions_before_final, catalog=catalog))
        .groupBy("pin_code", "status_name", "next_status")
        .agg(count("*").alias("moves"))
        .groupBy("pin_code")
        .applyInPandas(
            _make_markov_solver(
                p_delivered=Status.Delivered.name, p_cancelled=Status.Cancelled.name
            ),
            "pin_code bigint, status_name string, step_count bigint, p_delivered double, p_cancelled double",
        )
    )


def _transitions_before_final(
    events: DataFrame, hot: HotKeys, catalog: DataFrame
) -> DataFrame:
    """Return each order's transitions up to its first final status, with the order's smallest PIN."""

    def join_min_pin(df: DataFrame) -> DataFrame:
        min_pins = df.groupBy("order_id").agg(F.min("pin_code").alias("pin_code"))
        return df.drop("pin_code").join(broadcast(min_pins), "order_id")

    min_pin = F.min("pin_code").over(Window.partitionBy("order_id"))
    with_pin = hot.route(
        order_events(events),
        ordinary=lambda df: df.withColumn("pin_code", min_pin),
        hot=join_min_pin,
    )
    final_count = running_sum(indicator(col("is_final")))
    steps = order_steps(
        with_pin,
        catalog,
        hot,
        "pin_code",
        finals_so_far=final_count,
        next_status=next_value("status_name"),
    )
    return steps.where(col("finals_so_far") == 0).select(
        "pin_code", "status_name", "next_status"
    )


def _make_markov_solver(
    **absorbing_states: str,
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the per-PIN solver. The closure is serialized with the task, so executors do not need this package."""

    def solve(transitions: pd.DataFrame) -> pd.DataFrame:
        source_indices, statuses = pd.factorize(transitions["status_name"])
        # get_indexer returns -1 for any other terminal state, so it is counted in the last column.
        target_indices = pd.Index([*statuses, *absorbing_states.values()]).get_indexer(
            transitions["next_status"]
        )
        counts = np.zeros(
            (len(statuses), len(statuses) + len(absorbing_states) + 1), dtype=np.int64
        )
        np.add.at(
            counts, (source_indices, target_indices), transitions["moves"].to_numpy()
        )
        step_counts = counts.sum(axis=1)
        to_transient, to_absorbing = np.hsplit(
            counts[:, :-1] / step_counts[:, None], [len(statuses)]
        )
        probabilities = np.linalg.solve(
            np.eye(len(to_transient)) - to_transient, to_absorbing
        ).clip(0, 1)
        can_reach = to_absorbing > 0
        for _ in statuses:
            can_reach |= (to_transient > 0) @ can_reach
        base_columns = {
            "pin_code": transitions["pin_code"].iloc[0],
            "status_name": statuses,
            "step_count": step_counts,
        }
        return pd.DataFrame(
            base_columns
            | dict(zip(absorbing_states, np.where(can_reach, probabilities, 0.0).T))
        )

    return solve
