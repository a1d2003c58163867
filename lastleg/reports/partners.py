"""Partner performance reports: handovers, reliability, speed and workload."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from lastleg.functions.clock import MINUTE, month_start, seconds_between
from lastleg.functions.numbers import indicator
from lastleg.functions.status import has_status
from lastleg.functions.text import is_not_blank
from lastleg.operators.events import apply_per_order, timed_events, with_status
from lastleg.operators.hot_keys import HotKeys
from lastleg.operators.intervals import overlapping_pairs, split_by_day
from lastleg.operators.joins import join_lookup
from lastleg.operators.sequence import (
    deduplicate,
    position,
    previous,
    scan,
    with_next_time,
)
from lastleg.operators.stages import DELIVER, stage_times
from lastleg.schema import Status
from lastleg.sources.scratch import materialize

_ACCEPTANCE_ORDER = ("handed_at", "to_partner_id")
_JOB_FLAG_STATUSES = {
    "delivered": Status.Delivered,
    "dropped": Status.Dropped,
    "delayed": Status.DelayedatPickup,
    "failed": Status.DeliveryFailed,
}


def _timed_partner_events(events: DataFrame) -> DataFrame:
    """Return timestamped order events with a non-blank partner id."""
    return with_status(timed_events(events).filter(is_not_blank("partner_id")))


def _assignment_periods(events: DataFrame) -> DataFrame:
    """Return each partner's assignment period per order, from their first event on it to their last."""
    grouped = _timed_partner_events(events).groupBy("order_id", "partner_id")
    return grouped.agg(
        F.min("event_ts").alias("start"), F.max("event_ts").alias("end")
    ).filter("start < end")


def changes_of_partner(events: DataFrame, hot: HotKeys) -> DataFrame:
    """Return acceptances where the partner differs from the one who previously accepted the order."""
    accepted = _timed_partner_events(events).filter(has_status(Status.Accepted))
    acceptances = accepted.selectExpr(
        "order_id", "event_ts AS handed_at", "partner_id AS to_partner_id"
    )
    lag_measures = {
        "from_partner_id": previous("to_partner_id"),
        "taken_at": previous("handed_at"),
    }
    deduped = deduplicate(acceptances, ["order_id"], _ACCEPTANCE_ORDER, hot)
    return scan(deduped, ["order_id"], _ACCEPTANCE_ORDER, hot, **lag_measures).filter(
        "from_partner_id != to_partner_id"
    )


def handovers(events: DataFrame) -> DataFrame:
    """Return each handover between partners, with the previous partner's drop time and the time lost."""

    def find_handovers_with_drops(events: DataFrame, hot: HotKeys) -> DataFrame:
        numbered = scan(
            changes_of_partner(events, hot),
            ["order_id"],
            _ACCEPTANCE_ORDER,
            hot,
            handover_no=position(),
        )
        dropped = _timed_partner_events(events).filter(has_status(Status.Dropped))
        drops = dropped.selectExpr(
            "order_id", "partner_id AS from_partner_id", "event_ts AS dropped_at"
        )
        return with_next_time(
            numbered,
            "taken_at",
            drops,
            "dropped_at",
            ["order_id", "from_partner_id"],
            hot,
        )

    return apply_per_order(events, find_handovers_with_drops).select(
        "order_id",
        col("handover_no").cast("int"),
        "from_partner_id",
        "to_partner_id",
        when(col("dropped_at") <= col("handed_at"), col("dropped_at")).alias(
            "dropped_at"
        ),
        "handed_at",
        seconds_between("taken_at", "handed_at").alias("seconds_lost"),
    )


def scorecard(events: DataFrame) -> DataFrame:
    """Report each partner's monthly jobs, incidents, share of peers with a lower drop rate, and change in jobs."""
    jobs = (
        _timed_partner_events(events)
        .groupBy("order_id", "partner_id")
        .agg(
            month_start(F.min("event_ts")).alias("job_month"),
            *(
                F.max(indicator(has_status(status))).alias(name)
                for name, status in _JOB_FLAG_STATUSES.items()
            ),
        )
    )
    monthly_stats = materialize(
        jobs.groupBy("partner_id", "job_month")
        .agg(
            count("*").alias("jobs"),
            *(F.sum(name).alias(name) for name in _JOB_FLAG_STATUSES),
        )
        .withColumn("drop_rate", col("dropped") / col("jobs"))
    )
    # Rank over each month's distinct drop rates, since there are far fewer rates than partners.
    month_window = Window.partitionBy("job_month")
    lower_rate_count = F.sum("count").over(month_window.orderBy("drop_rate")) - col(
        "count"
    )
    rate_counts = monthly_stats.groupBy("job_month", "drop_rate").count()
    percentile_ranks = rate_counts.withColumn(
        "drop_standing", lower_rate_count / F.sum("count").over(month_window)
    )
    partner_window = Window.partitionBy("partner_id").orderBy("job_month")
    worked_last_month = lag("job_month").over(partner_window) == add_months(
        "job_month", -1
    )
    jobs_change = col("jobs") - when(
        worked_last_month, lag("jobs").over(partner_window)
    ).otherwise(0)
    return join_lookup(
        monthly_stats, percentile_ranks, ["job_month", "drop_rate"]
    ).select(*monthly_stats.columns, "drop_standing", jobs_change.alias("jobs_change"))


def leaderboard(
    events: DataFrame, areas: DataFrame, top_n: int = 5, min_deliveries: int = 5
) -> DataFrame:
    """Return the `top_n` partners with the shortest mean delivery time in each city and month."""
    window = Window.partitionBy("city_name", "order_month").orderBy(
        "mean_minutes", desc("deliveries"), "partner_id"
    )
    return (
        stage_times(events, DELIVER)
        .filter(is_not_blank("partner_id"))
        .join(areas, "pin_code")
        .groupBy(
            "city_name", month_start("pending_at").alias("order_month"), "partner_id"
        )
        # Divide only once so that floating-point rounding cannot break ties between equal means.
        .agg(
            count("*").alias("deliveries"),
            (F.sum("seconds") / (count("*") * MINUTE)).alias("mean_minutes"),
        )
        .filter(col("deliveries") >= min_deliveries)
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= top_n)
        .select(
            "city_name",
            "order_month",
            "place",
            "partner_id",
            "deliveries",
            "mean_minutes",
        )
    )


def overlapping_orders(events: DataFrame) -> DataFrame:
    """Find pairs of orders assigned to one partner concurrently, with the start and duration of the overlap."""
    return overlapping_pairs(
        _assignment_periods(events), "partner_id", "order_id"
    ).select(
        "partner_id",
        least("earlier", "later").alias("order_a"),
        greatest("earlier", "later").alias("order_b"),
        col("start").alias("overlap_start"),
        seconds_between("start", "end").alias("overlap_seconds"),
    )


def busy_time(events: DataFrame) -> DataFrame:
    """Compute each partner's daily order count, seconds with 1+ and 2+ active orders, and peak concurrency."""
    endpoints = array(
        struct(col("start").alias("moment"), lit(1).alias("change")),
        struct(col("end").alias("moment"), lit(-1).alias("change")),
    )
    # Summing deltas per second caps each window partition below at one row per second of the day.
    deltas = (
        split_by_day(_assignment_periods(events))
        .select("partner_id", col("day").alias("work_day"), inline(endpoints))
        .groupBy("partner_id", "work_day", "moment")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("taken")
        )
    )
    window = Window.partitionBy("partner_id", "work_day").orderBy("moment")
    intervals = deltas.withColumns(
        {
            "held": F.sum("change").over(window),
            "seconds": seconds_between("moment", lead("moment").over(window)),
        }
    )
    return intervals.groupBy("partner_id", "work_day").agg(
        F.sum("taken").alias("orders_held"),
        F.sum(when(col("held") >= 1, col("seconds")).otherwise(0)).alias(
            "busy_seconds"
        ),
        F.sum(when(col("held") >= 2, col("seconds")).otherwise(0)).alias(
            "stacked_seconds"
        ),
        F.max("held").alias("peak_orders"),
    )
