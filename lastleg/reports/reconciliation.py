"""Reconcile the summaries against their documented rules, each other and previously published results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lastleg.functions.clock import month_start, seconds_between
from lastleg.functions.status import event_time_if_status
from lastleg.operators.events import requestor_events, timed_events
from lastleg.operators.funnel import DELIVERY_FUNNEL, PENDING, reduce_with_milestones
from lastleg.operators.joins import filter_by_keys
from lastleg.operators.orders import (
    ORDER_KEY,
    combine_progress,
    facts_from_progress,
    order_progress,
)
from lastleg.operators.partner_summary import summaries_under_all_rules
from lastleg.operators.requestor_summary import filter_dated, summarise_orders
from lastleg.operators.stages import DELIVER, STAGES, Stage
from lastleg.schema import (
    DELIVERY_STATISTICS,
    PARTNER_KEY,
    REQUESTOR_KEY,
    REQUESTOR_STATISTICS,
    Rules,
    Status,
)
from lastleg.sources.declared import conform_to_schema
from lastleg.sources.scratch import materialize
from lastleg.sources.splits import small_shuffle_reads

_COMPARED_COLUMNS = {
    "orders": "total_orders",
    "delivered": "total_delivered",
    "minutes": "time_to_deliver",
}


def compare_rules(events: DataFrame) -> DataFrame:
    """Find partner summary groups whose orders, deliveries or delivery time differ between the rule sets."""
    summaries = summaries_under_all_rules(events)
    schema = StructType([summaries.schema["rules"], *DELIVERY_STATISTICS])
    metrics = struct(*_COMPARED_COLUMNS.values())
    pivot_aggs = [
        F.max(when(col("rules") == rules.value, metrics)).alias(rules.value)
        for rules in Rules
    ]
    coded, documented = (col(rules.value) for rules in Rules)
    found_in = (
        when(documented.isNull(), "coded")
        .when(coded.isNull(), "documented")
        .otherwise("both")
    )
    metric_columns = [
        col(rules.value)[column].alias(f"{rules.value}_{name}")
        for name, column in _COMPARED_COLUMNS.items()
        for rules in Rules
    ]
    mismatches = (
        conform_to_schema(summaries, schema)
        .groupBy(*PARTNER_KEY)
        .agg(*pivot_aggs)
        .filter(~coded.eqNullSafe(documented))
    )
    return mismatches.select(*PARTNER_KEY, found_in.alias("found_in"), *metric_columns)


def delivery_time_disagreements(events: DataFrame) -> DataFrame:
    """Find orders whose delivery time differs between the two summaries.

    The partner summary measures from the order's anchor event to the first delivery after it. The requestor
    summary uses only that requestor's events and measures to the last delivery.
    """

    def aggregate_by_requestor(events: DataFrame) -> DataFrame:
        seconds = seconds_between(
            F.min(event_time_if_status(Status.PendingAssignment)),
            F.max(event_time_if_status(Status.Delivered)),
        )
        return (
            requestor_events(events)
            .groupBy(*ORDER_KEY, "partner_seconds")
            .agg(seconds.alias("requestor_seconds"))
        )

    order_columns = {"partner_seconds": DELIVER.seconds}
    return (
        reduce_with_milestones(
            timed_events(events),
            DELIVER.funnel,
            order_columns,
            aggregate_by_requestor,
            ["requestor_id"],
        )
        .filter(~col("partner_seconds").eqNullSafe(col("requestor_seconds")))
        .select("requestor_id", "order_id", "partner_seconds", "requestor_seconds")
    )


def lost_stages(events: DataFrame) -> DataFrame:
    """Find completed stages whose duration the coded rules exclude from the partner summary, with the reason.

    A stage is included only if its partner has an event on the order with the anchor event's PIN and month.
    """
    order_columns = {
        "anchor_pin": PENDING.pin,
        "anchor_month": month_start(PENDING.time),
    }
    for stage in STAGES:
        order_columns |= {
            f"{stage.end.name}_by": stage.end.partner,
            f"{stage.end.name}_seconds": stage.seconds,
        }

    def build_stage_check(stage: Stage) -> Column:
        partner = col(f"{stage.end.name}_by")
        matches_partner_and_pin = (col("partner_id") == partner) & (
            col("pin_code") == col("anchor_pin")
        )
        reason = (
            when(partner == "", "empty_partner")
            .when(col("anchor_pin").isNull(), "null_pin")
            .when(count_if(matches_partner_and_pin) == 0, "other_pin")
            .when(
                count_if(matches_partner_and_pin & col("in_month")) == 0, "other_month"
            )
        )
        return struct(
            lit(stage.name).alias("stage_type"),
            partner.alias("partner_id"),
            col(f"{stage.end.name}_seconds").alias("duration_seconds"),
            reason.alias("reason"),
        )

    def check_stages(events: DataFrame) -> DataFrame:
        flagged = events.withColumn(
            "in_month", month_start("event_ts") == col("anchor_month")
        )
        return flagged.groupBy("order_id", *order_columns).agg(
            array(*map(build_stage_check, STAGES)).alias("stages")
        )

    orders = reduce_with_milestones(
        timed_events(events), DELIVERY_FUNNEL, order_columns, check_stages
    )
    return orders.select("order_id", inline("stages")).dropna(
        subset=["partner_id", "reason"]
    )


def requestor_restatements(log: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the rows that new events insert, update or delete in the published requestor summary."""
    with small_shuffle_reads(new_events):
        incoming_progress = materialize(order_progress(new_events))
    with small_shuffle_reads(log):
        old_progress = materialize(
            order_progress(
                filter_by_keys(log, incoming_progress.select("requestor_id"))
            )
        )
    merged_progress = combine_progress(old_progress.unionByName(incoming_progress))
    metric_names = [
        name for name in REQUESTOR_STATISTICS.names if name not in REQUESTOR_KEY
    ]

    def build_summary(progress: DataFrame, alias: str) -> DataFrame:
        summary = summarise_orders(filter_dated(facts_from_progress(progress)))
        return summary.select(*REQUESTOR_KEY, struct(*metric_names).alias(alias))

    old, new = col("old"), col("new")
    changed_columns = concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in metric_names)
    )
    return (
        build_summary(old_progress, "old")
        .join(build_summary(merged_progress, "new"), list(REQUESTOR_KEY), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *REQUESTOR_KEY,
            when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update")
            .alias("change_type"),
            when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
            old["total_orders_placed"].alias("old_orders"),
            new["total_orders_placed"].alias("new_orders"),
        )
    )
