"""Demand and service levels per PIN, zone and city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    grouping,
    hour,
    inline,
    lag,
    lead,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    try_divide,
    weekday,
    when,
)

from lastleg.functions.clock import (
    HOUR,
    MINUTE,
    add_seconds,
    day_of,
    floor_time,
    month_start,
)
from lastleg.functions.text import is_not_blank
from lastleg.operators.events import timed_events
from lastleg.operators.funnel import PENDING, Milestone, find_anchors, find_milestones
from lastleg.operators.joins import broadcast_if_small
from lastleg.operators.orders import placed_orders
from lastleg.operators.quantiles import histogram, with_quantiles
from lastleg.operators.sequence import running_sum, scan_in_slices
from lastleg.operators.stages import ACCEPT, DELIVER, stage_times
from lastleg.schema import FINAL_STATUSES
from lastleg.sources.scratch import materialize

_AREA_COLUMNS = ("city_name", "zone_name", "pin_code")
_DAYS_PER_WEEK = 7
_BASELINE_WEEKS = 4


def rollup(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Roll up monthly orders, exact distinct requestors and outcomes at the PIN, zone, city and overall levels."""
    grouping_sets = [
        ["order_month", *_AREA_COLUMNS[:depth]]
        for depth in range(len(_AREA_COLUMNS) + 1)
    ]
    area_level = (
        when(grouping("pin_code") == 0, "pin")
        .when(grouping("zone_name") == 0, "zone")
        .when(grouping("city_name") == 0, "city")
        .otherwise("all")
    )
    outcomes = ("delivered", "cancelled", "failed")
    return (
        placed_orders(events)
        .groupBy(
            month_start("placed_at").alias("order_month"), "pin_code", "requestor_id"
        )
        .agg(
            count("*").alias("order_count"),
            *(F.sum(f"is_{name}").alias(name) for name in outcomes),
        )
        .join(areas, "pin_code", "left")
        .groupingSets(grouping_sets, "order_month", *_AREA_COLUMNS)
        .agg(
            area_level.alias("area_level"),
            count_distinct("requestor_id").alias("requestors"),
            *(F.sum(name).alias(name) for name in ("order_count", *outcomes)),
        )
        .select(
            "order_month",
            "area_level",
            *_AREA_COLUMNS,
            "order_count",
            "requestors",
            *outcomes,
        )
    )


def delivery_percentiles(events: DataFrame, sla_minutes: int = 45) -> DataFrame:
    """Compute exact p50, p90 and p99 delivery times and count SLA breaches per PIN and month."""
    keys = ["pin_code", "order_month"]
    percentiles = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}
    deliveries = stage_times(events, DELIVER).withColumn(
        "order_month", month_start("pending_at")
    )
    late_count = when(
        col("seconds") > sla_minutes * MINUTE, col("frequency")
    ).otherwise(0)
    return (
        with_quantiles(
            histogram(deliveries, keys, "seconds"), keys, "seconds", **percentiles
        )
        .groupBy(*keys, *percentiles)
        .agg(
            F.sum("frequency").alias("deliveries"),
            F.sum(late_count).alias("late_deliveries"),
        )
        .select(*keys, "deliveries", *percentiles, "late_deliveries")
    )


def slow_deliveries(
    events: DataFrame, mad_threshold: int = 5, min_deliveries: int = 10
) -> DataFrame:
    """Find deliveries more than `mad_threshold` median absolute deviations (MAD) above their PIN's median time."""
    deliveries = materialize(
        stage_times(events, DELIVER)
        .filter(col("pin_code").isNotNull())
        .select("order_id", "pin_code", col("seconds").alias("delivery_seconds"))
    )
    duration_counts = histogram(deliveries, ["pin_code"], "delivery_seconds")
    abs_deviations = with_quantiles(
        duration_counts, ["pin_code"], "delivery_seconds", median_seconds=50
    ).withColumn("distance", F.abs(col("delivery_seconds") - col("median_seconds")))
    pin_stats = (
        with_quantiles(abs_deviations, ["pin_code"], "distance", mad_seconds=50)
        .groupBy("pin_code", "median_seconds", "mad_seconds")
        .agg(F.sum("frequency").alias("deliveries"))
        .filter(col("deliveries") >= min_deliveries)
    )
    return (
        deliveries.join(broadcast_if_small(pin_stats), "pin_code")
        .filter(
            col("delivery_seconds")
            > col("median_seconds") + mad_threshold * col("mad_seconds")
        )
        .select(*deliveries.columns, "median_seconds", "mad_seconds")
    )


def demand_heatmap(events: DataFrame) -> DataFrame:
    """Return order count, share of the PIN total and mean time to accept per PIN, weekday (Monday is 1) and hour."""
    hourly_demand = (
        find_milestones(events, ACCEPT.funnel)
        .groupBy(
            PENDING.pin.alias("pin_code"),
            (weekday(day_of(PENDING.time)) + 1).alias("week_day"),
            hour(PENDING.time).alias("hour_of_day"),
        )
        .agg(
            count("*").alias("order_count"),
            avg(ACCEPT.seconds).alias("mean_wait_seconds"),
        )
    )
    share = col("order_count") / F.sum("order_count").over(
        Window.partitionBy("pin_code")
    )
    return hourly_demand.select(
        "pin_code",
        "week_day",
        "hour_of_day",
        "order_count",
        share.alias("pin_share"),
        "mean_wait_seconds",
    )


def daily_orders(events: DataFrame) -> DataFrame:
    """Count orders per PIN and `order_day`, the date of the first pending event. Days without orders are omitted."""
    anchors = (
        find_anchors(events)
        .select(PENDING.pin, day_of(PENDING.time).alias("order_day"))
        .dropna()
    )
    return anchors.groupBy("pin_code", "order_day").agg(count("*").alias("order_count"))


def demand_trend(
    events: DataFrame, surge_factor: float = 2, min_surge_orders: int = 5
) -> DataFrame:
    """Build a gap-filled daily series per PIN with a 7-day rolling sum, flagging surges above the weekday baseline."""
    pin_window = Window.partitionBy("pin_code").orderBy("order_day")
    fill_end_day = coalesce(
        date_sub(lead("order_day").over(pin_window), 1), "order_day"
    )
    daily_counts = (
        daily_orders(events)
        .withColumn("days", sequence("order_day", fill_end_day))
        .select(
            "pin_code", "order_count", posexplode("days").alias("offset", "order_day")
        )
        .withColumn(
            "order_count", when(col("offset") == 0, col("order_count")).otherwise(0)
        )
    )
    baseline = (
        sum(
            lag("order_count", _DAYS_PER_WEEK * (week + 1)).over(pin_window)
            for week in range(_BASELINE_WEEKS)
        )
        / _BASELINE_WEEKS
    )
    is_surge = (col("order_count") >= min_surge_orders) & (
        col("order_count") > surge_factor * baseline
    )
    return daily_counts.select(
        "pin_code",
        "order_day",
        "order_count",
        F.sum("order_count")
        .over(pin_window.rowsBetween(1 - _DAYS_PER_WEEK, 0))
        .alias("week_orders"),
        baseline.alias("usual_orders"),
        coalesce(is_surge, lit(False)).alias("is_surge"),
    )


def backlog_peaks(events: DataFrame, timeout_hours: int = 3) -> DataFrame:
    """Return peak concurrent open orders per PIN and day. Orders with no final status expire after `timeout_hours`."""
    closed = Milestone("closed", FINAL_STATUSES, PENDING)
    end_time = coalesce(closed.time, add_seconds(PENDING.time, timeout_hours * HOUR))
    boundary_events = array(
        struct(PENDING.time.alias("moment"), lit(1).alias("change")),
        struct(end_time.alias("moment"), lit(-1).alias("change")),
    )
    deltas = (
        find_milestones(events, [PENDING, closed])
        .select(PENDING.pin, inline(boundary_events))
        .groupBy("pin_code", "moment")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("opened")
        )
    )
    backlog = scan_in_slices(
        materialize(deltas),
        ["pin_code"],
        ["moment"],
        day_of("moment"),
        open=running_sum(col("change")),
    )
    return (
        backlog.filter(col("opened") > 0)
        .groupBy("pin_code", day_of("moment").alias("order_day"))
        .agg(
            F.sum("opened").alias("opened"),
            F.max("open").alias("peak_open"),
            min_by("moment", struct(-col("open"), "moment")).alias("peak_at"),
        )
    )


def supply_and_demand(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Compare new orders with distinct active partners per zone and clock hour."""

    def count_by_hour(
        df: DataFrame, new_orders: Column, active_partners: Column
    ) -> DataFrame:
        grouped = df.join(areas, "pin_code").groupBy(
            "city_name", "zone_name", floor_time("event_ts", HOUR)
        )
        return grouped.agg(new_orders, active_partners).toDF(*keys, *count_columns)

    keys = ("city_name", "zone_name", "hour_start")
    count_columns = ("new_orders", "active_partners")
    demand = count_by_hour(
        find_anchors(events).select(PENDING.pin, PENDING.time), count("*"), lit(0)
    )
    partner_events = timed_events(events).filter(is_not_blank("partner_id"))
    supply = count_by_hour(partner_events, lit(0), count_distinct("partner_id"))
    return (
        demand.unionByName(supply)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumn("orders_per_partner", try_divide(*count_columns))
    )
