"""Order lifecycle reports: status history, transitions, violations and path variants."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    nullif,
    sequence,
    sort_array,
    struct,
    when,
)

from lastleg.functions.clock import day_of, seconds_between
from lastleg.functions.numbers import indicator, sums, integer_divide
from lastleg.operators.events import apply_per_order, find_hot_orders
from lastleg.operators.hot_keys import HotKeys
from lastleg.operators.quantiles import with_quantiles
from lastleg.operators.sequence import (
    next_value,
    position,
    previous,
    scan,
    scan_balanced,
)
from lastleg.operators.steps import with_step_measures, order_steps
from lastleg.schema import Status
from lastleg.settings import HOT_KEY_ROWS
from lastleg.sources.scratch import materialize

_TRANSITION_KEY = ["from_status", "to_status"]
_PATH_SEPARATOR = ">"


def status_history(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build each order's SCD Type 2 status history without gaps or overlaps. The current period is open-ended."""
    return apply_per_order(events, partial(_status_periods, catalog=catalog))


def _status_periods(events: DataFrame, hot: HotKeys, catalog: DataFrame) -> DataFrame:
    """Derive each period from its first step and the next step that starts a period or is the order's last."""
    steps = order_steps(
        events,
        catalog,
        hot,
        step_no=position(),
        before=previous("status_name"),
        after=next_value("status_name"),
    )
    marked_steps = steps.withColumn(
        "opened_at", expr("if(status_name <=> before, NULL, event_ts)")
    )
    periods = with_step_measures(
        marked_steps.filter("opened_at IS NOT NULL OR after IS NULL"),
        hot,
        period_no=position(),
        valid_to=next_value("opened_at"),
        next_no=next_value("step_no"),
    )
    is_current = col("valid_to").isNull()
    return periods.filter(col("opened_at").isNotNull()).select(
        "order_id",
        col("period_no").cast("int"),
        "status_name",
        col("opened_at").alias("valid_from"),
        "valid_to",
        (coalesce("next_no", "step_no") - col("step_no") + indicator(is_current)).alias(
            "step_count"
        ),
        is_current.alias("is_current"),
    )


def open_orders_by_day(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the orders in each open status at the end of each day in the log. Zero counts are omitted.

    Each step emits a +1 delta on its own day and a -1 on the next step's day, so an order that stays open costs
    no more to process than one that finishes.
    """
    steps = order_steps(
        events, catalog, find_hot_orders(events), next_ts=next_value("event_ts")
    )
    deltas = materialize(
        steps.selectExpr(
            "status_name",
            "is_final",
            "stack(2, event_ts, 1, next_ts, -1) AS (moment, change)",
        )
        .dropna()
        .groupBy("status_name", "is_final", day_of("moment").alias("day"))
        .agg(*sums("change"))
    )
    status_window = Window.partitionBy("status_name").orderBy("day")
    end_day = coalesce(
        date_sub(lead("day").over(status_window), 1), deltas.agg(F.max("day")).scalar()
    )
    return (
        deltas.filter(~col("is_final"))
        .withColumns(
            {"open_orders": F.sum("change").over(status_window), "until": end_day}
        )
        .filter(col("open_orders") > 0)
        .select(
            explode(sequence("day", "until")).alias("closing_day"),
            "status_name",
            "open_orders",
        )
    )


def lifecycle_violations(
    events: DataFrame, catalog: DataFrame, allowed_transitions: DataFrame
) -> DataFrame:
    """Find steps that have an invalid initial status, make a disallowed transition, or leave the order unfinished."""
    steps = order_steps(
        events,
        catalog,
        find_hot_orders(events),
        step_no=position(),
        previous_status=previous("status_name"),
        next_ts=next_value("event_ts"),
    )
    is_allowed = (col("previous_status") == col("from_status")) & (
        col("status_name") == col("to_status")
    )
    is_first = col("step_no") == 1
    violations = array(
        when(
            is_first & (col("status_name") != Status.PendingAssignment.name),
            "bad_start",
        ),
        when(~is_first & col("to_status").isNull(), "bad_move"),
        when(col("next_ts").isNull() & ~col("is_final"), "unfinished"),
    )
    return (
        steps.join(allowed_transitions, is_allowed, "left")
        .withColumn("fault", explode(violations))
        .filter(col("fault").isNotNull())
        .select(
            "order_id",
            col("step_no").cast("int"),
            "fault",
            "previous_status",
            "status_name",
            "event_ts",
        )
    )


def status_transitions(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the frequency, distinct order count and duration statistics of each status transition."""
    # Counting a transition's first occurrence per order gives distinct orders without a second pass over the log.
    counts = (
        apply_per_order(events, partial(_numbered_transitions, catalog=catalog))
        .groupBy(*_TRANSITION_KEY, "seconds")
        .agg(
            count("*").alias("frequency"),
            count_if(col("occurrence") == 1).alias("orders"),
        )
    )
    total_outgoing = F.sum(F.sum("frequency")).over(Window.partitionBy("from_status"))
    return (
        with_quantiles(counts, _TRANSITION_KEY, "seconds", median_seconds=50)
        .groupBy(*_TRANSITION_KEY)
        .agg(
            *sums(moves="frequency", order_count="orders"),
            (F.sum("frequency") / total_outgoing).alias("move_share"),
            (F.sum(col("seconds") * col("frequency")) / F.sum("frequency")).alias(
                "mean_seconds"
            ),
            F.max("median_seconds").alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def _numbered_transitions(
    events: DataFrame, hot: HotKeys, catalog: DataFrame
) -> DataFrame:
    steps = order_steps(
        events,
        catalog,
        hot,
        from_status=previous("status_name"),
        since=previous("event_ts"),
    )
    transitions = steps.filter(col("from_status").isNotNull()).select(
        "order_id",
        "from_status",
        col("status_name").alias("to_status"),
        seconds_between("since", "event_ts").alias("seconds"),
    )
    return scan(
        transitions,
        ["order_id", *_TRANSITION_KEY],
        ["seconds"],
        hot,
        occurrence=position(),
    )


def path_variants(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank distinct status paths by order count, collapsing consecutive duplicate statuses."""
    paths = materialize(
        apply_per_order(events, partial(_order_paths, catalog=catalog))
        .groupBy("status_path")
        .agg(
            count("*").alias("order_count"),
            avg(seconds_between("first_ts", "last_ts")).alias("mean_seconds"),
        )
    )
    total_orders = paths.agg(F.sum("order_count")).scalar()
    ranked = scan_balanced(
        paths.withColumn("rarity", -col("order_count")),
        [],
        ["rarity", "status_path"],
        path_rank=position(),
    )
    share = (col("order_count") / total_orders).alias("order_share")
    return ranked.select(
        "status_path", "path_rank", "order_count", share, "mean_seconds"
    )


def _order_paths(events: DataFrame, hot: HotKeys, catalog: DataFrame) -> DataFrame:
    steps = order_steps(
        events, catalog, hot, place=position(), before=previous("status_name")
    )
    new_status = when(~col("status_name").eqNullSafe(col("before")), col("status_name"))
    parts = steps.withColumns(
        {
            "status_path": new_status,
            "first_ts": col("event_ts"),
            "last_ts": col("event_ts"),
        }
    )
    # Pre-aggregate a hot order's path in chunks so that no single task collects all its steps.
    return hot.route(
        parts.withColumn(
            "piece", integer_divide(col("place"), HOT_KEY_ROWS.get(events.sparkSession))
        ),
        ordinary=_concat_path_parts,
        hot=lambda hot_parts: _concat_path_parts(
            _concat_path_parts(hot_parts, "piece")
        ),
    )


def _concat_path_parts(parts: DataFrame, *within: str) -> DataFrame:
    sorted_parts = sort_array(collect_list(struct("place", "status_path")))[
        "status_path"
    ]
    return parts.groupBy("order_id", *within).agg(
        F.min("place").alias("place"),
        nullif(array_join(sorted_parts, _PATH_SEPARATOR), lit("")).alias("status_path"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
