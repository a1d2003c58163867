"""Feed arrival reports: late, out-of-order and duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from lastleg.functions.clock import DAY, HOUR, MINUTE, day_of, seconds_between
from lastleg.operators.events import find_hot_orders, order_events
from lastleg.operators.joins import filter_by_keys, join_lookup
from lastleg.operators.sequence import running_max, scan
from lastleg.schema import EVENT_COLUMNS
from lastleg.sources.scratch import materialize


def lateness_profile(feed: DataFrame) -> DataFrame:
    """Count arrivals per day and lag bucket, and how many arrived after a later event of the same order."""
    arrivals = feed.select("order_id", "received_at", "event_ts")
    # Break received_at ties by event time so that rows received together are not counted as out of order.
    sequenced = scan(
        order_events(arrivals),
        ["order_id"],
        ["received_at", "event_ts"],
        find_hot_orders(feed),
        latest_seen=running_max(col("event_ts")),
    ).unionByName(arrivals.filter(col("order_id").isNull()), allowMissingColumns=True)
    lag = col("lag_seconds")
    lag_bucket = (
        when(lag.isNull(), "undated")
        .when(lag < 0, "early")
        .when(lag <= MINUTE, "minute")
        .when(lag <= HOUR, "hour")
        .when(lag <= DAY, "day")
        .otherwise("longer")
    )
    return (
        sequenced.withColumn("lag_seconds", seconds_between("event_ts", "received_at"))
        .groupBy(
            day_of("received_at").alias("received_on"), lag_bucket.alias("lag_band")
        )
        .agg(
            count("*").alias("event_rows"),
            count_if(col("latest_seen") > col("event_ts")).alias("overtaken_rows"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def replay_audit(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify each arrival as 'in_log', 'repeat', 'no_order', 'known_order' or 'new_order'.

    The first two are replays. Appending only the others adds each missing event exactly once.
    """
    logged_events = materialize(filter_by_keys(log, feed.select("order_id")).distinct())
    all_events = feed.select(
        *EVENT_COLUMNS, struct("received_at", "arrival_id").alias("arrival")
    ).unionByName(logged_events, allowMissingColumns=True)
    # Most events occur only once, so filtering to duplicates keeps this side of the join small.
    duplicates = (
        all_events.groupBy(*EVENT_COLUMNS)
        .agg(
            count("*").alias("sightings"),
            bool_or(col("arrival").isNull()).alias("is_in_log"),
            F.min("arrival")["arrival_id"].alias("first_arrival_id"),
        )
        .filter(col("sightings") > 1)
    )
    known_orders = (
        logged_events.select("order_id").distinct().withColumn("is_known", lit(True))
    )
    verdict = (
        when(col("is_in_log"), "in_log")
        .when(col("arrival_id") != col("first_arrival_id"), "repeat")
        .when(col("order_id").isNull(), "no_order")
        .when(col("is_known"), "known_order")
        .otherwise("new_order")
    )
    arrivals = join_lookup(feed, known_orders, ["order_id"])
    return join_lookup(arrivals, duplicates, EVENT_COLUMNS).select(
        "arrival_id", "load_no", verdict.alias("verdict")
    )
