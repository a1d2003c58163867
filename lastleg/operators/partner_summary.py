"""Monthly summary per PIN and partner: order count, a total for each status and four mean stage durations.

The summary is built in two steps. The first computes tallies: additive partial aggregates that can be summed across
orders or retracted, which allows incremental loads to be merged. The second derives the output columns from them.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count_distinct, explode, lit, when

from lastleg.functions.clock import MINUTE, calendar_period, month_start
from lastleg.functions.numbers import divide_half_up, scaled_int_to_decimal, sums
from lastleg.operators.events import partner_events
from lastleg.operators.funnel import (
    DELIVERY_FUNNEL,
    PENDING,
    Milestone,
    reduce_with_milestones,
)
from lastleg.operators.joins import join_lookup
from lastleg.operators.stages import STAGES, stage_metrics
from lastleg.schema import DELIVERY_STATISTICS, PARTNER_KEY, STATUS_TOTALS, Rules
from lastleg.sources.declared import conform_to_schema

_FIRST_EVENT = Milestone("first_event")
_GROUP_KEY = ("pin_code", "partner_id", "month")
_STAGE_TIME_COLUMNS = tuple(stage.summary_column for stage in STAGES)


@dataclass(frozen=True)
class _CountingExprs:
    """SQL expressions for an event's grouping key, its stage match condition, and the count and duration weights."""

    pin_code: str
    month: str
    meets_stages: str
    count_weight: str
    time_weight: str


_COUNTING_EXPRS = {
    Rules.CODED: _CountingExprs(
        pin_code="pin_code",
        month="event_month",
        meets_stages="pin_code = anchor_pin AND month = anchor_month",
        count_weight=f"greatest(1, {' + '.join(f'int({time_col} IS NOT NULL)' for time_col in _STAGE_TIME_COLUMNS)})",
        time_weight="events",
    ),
    Rules.DOCUMENTED: _CountingExprs(
        pin_code="if(anchor_month IS NULL, pin_code, anchor_pin)",
        month="coalesce(anchor_month, first_month, event_month)",
        meets_stages="true",
        count_weight="1",
        time_weight="1",
    ),
}


def delivery_statistics(events: DataFrame, rules: Rules = Rules.CODED) -> DataFrame:
    """Build the partner summary from an event log.

    Under the coded rules, an event is grouped by its own PIN and month. It is counted once for each stage that its
    partner completed on the order in that group, so a normal delivery adds 4 to each status total, and the stage
    means are weighted by event count. Use the documented rules for true counts.
    """
    return conform_to_schema(
        with_published_columns(partner_tallies(events, rules), rules),
        DELIVERY_STATISTICS,
    )


def partner_tallies(events: DataFrame, rules: Rules) -> DataFrame:
    """Compute the tallies for each summary key, shuffling the events once."""
    return _aggregate_contributions(
        _order_contributions(events, rules).withColumn("sign", lit(1))
    )


def summaries_under_all_rules(events: DataFrame) -> DataFrame:
    """Build the summary for every rule set, identified by a `rules` column, shuffling the events once."""
    tallies = _aggregate_contributions(
        _order_contributions(events, *Rules).withColumn("sign", lit(1)), "rules"
    )
    return with_published_columns(tallies, col("rules"))


def tally_changes(earlier: DataFrame, arrived: DataFrame, rules: Rules) -> DataFrame:
    """Return the tally deltas for new events. `earlier` must hold all prior events of the affected orders.

    A single pass processes two versions of each order: `+id` adds its new state and `-id` retracts its previous one.
    """

    def with_signed_order_ids(events: DataFrame, *signs: str) -> DataFrame:
        return events.withColumn(
            "order_id",
            explode(array(*(concat(lit(sign), "order_id") for sign in signs))),
        )

    contributions = _order_contributions(
        with_signed_order_ids(earlier, "+", "-").unionByName(
            with_signed_order_ids(arrived, "+")
        ),
        rules,
    )
    return _aggregate_contributions(
        contributions.withColumn("sign", F.expr("if(startswith(order_id, '-'), -1, 1)"))
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Sum the tallies by summary key."""
    return tallies.groupBy(*PARTNER_KEY).agg(
        *sums(*(name for name in tallies.columns if name not in PARTNER_KEY))
    )


def summarise_tallies(tallies: DataFrame, rules: Rules) -> DataFrame:
    """Merge tallies and their deltas into summary rows, dropping groups with no remaining events."""
    return conform_to_schema(
        with_published_columns(merge_tallies(tallies).filter("events > 0"), rules),
        DELIVERY_STATISTICS,
    )


def with_published_columns(tallies: DataFrame, rules: Rules | Column) -> DataFrame:
    """Add the summary's total and mean columns to the tallies. `rules` may be a column naming each row's rule set."""
    # Under the coded rules, status totals are null for a group in which every event has a null status.
    is_coded = (
        lit(rules is Rules.CODED)
        if isinstance(rules, Rules)
        else rules == Rules.CODED.value
    )
    has_totals = ~is_coded | (col("events_with_status") > 0)
    totals = {
        total_col: when(has_totals, col(f"{total_col}_sum"))
        for total_col in STATUS_TOTALS.values()
    }
    means = {
        time_col: scaled_int_to_decimal(
            divide_half_up(col(f"{time_col}_sum"), col(f"{time_col}_weight")), 2
        )
        for time_col in _STAGE_TIME_COLUMNS
    }
    return tallies.withColumns({"total_orders": col("orders")} | totals | means)


def partner_order_counts(events: DataFrame) -> DataFrame:
    """Compute only the summary's `total_orders`, which does not require milestones."""
    groups = partner_events(events).groupBy(
        "pin_code", "partner_id", *calendar_period("event_ts")
    )
    counts = groups.agg(count_distinct("order_id").alias("total_orders"))
    return conform_to_schema(counts, DELIVERY_STATISTICS[: len(counts.columns)])


def events_with_stages(events: DataFrame) -> DataFrame:
    """Return the event-stage pairs counted under the coded rules, for tracing a total back to its events.

    The summary itself never runs this join. Events with a null PIN or timestamp match no stage.
    """
    dated_events = partner_events(events).select("*", *calendar_period("event_ts"))
    stages = stage_metrics(events).filter(col("pin_code").isNotNull())
    join_keys = ["order_id", *PARTNER_KEY]
    return join_lookup(dated_events, stages, join_keys).select(
        *join_keys,
        "requestor_id",
        "order_status",
        "event_ts",
        "stage_type",
        "duration_minutes",
    )


def _order_contributions(events: DataFrame, *rules: Rules) -> DataFrame:
    """Compute each order's contribution to each group: event counts, stage durations and the weights for both.

    Stage durations are integers in hundredths of a minute.
    """
    funnel = DELIVERY_FUNNEL
    milestone_exprs = {
        "anchor_pin": PENDING.pin,
        "anchor_month": month_start(PENDING.time),
    }
    for stage, time_col in zip(STAGES, _STAGE_TIME_COLUMNS):
        milestone_exprs |= {
            time_col: divide_half_up(stage.seconds * 100, MINUTE),
            f"{time_col}_by": stage.end.partner,
        }
    if Rules.DOCUMENTED in rules:
        funnel = (*funnel, _FIRST_EVENT)
        milestone_exprs = milestone_exprs | {
            "first_month": month_start(_FIRST_EVENT.time)
        }
    flagged_events = events.withColumn(
        "has_status_text", col("order_status").isNotNull()
    )
    return reduce_with_milestones(
        flagged_events,
        funnel,
        milestone_exprs,
        partial(_count_per_order, rules=rules),
        ["has_status_text"],
    )


def _count_per_order(events: DataFrame, rules: tuple[Rules, ...]) -> DataFrame:
    def build_case_sql(name: str) -> str:
        cases = (
            f"WHEN '{rule_set.value}' THEN {getattr(_COUNTING_EXPRS[rule_set], name)}"
            for rule_set in rules
        )
        return f"CASE rules {' '.join(cases)} END"

    def build_case_columns(*names: str) -> dict[str, Column]:
        return {name: F.expr(build_case_sql(name)) for name in names}

    # With FILTER clauses, an event updates only the total for its status instead of adding zero to all the others.
    agg_exprs = [
        "count(*) AS events",
        "count(*) FILTER (WHERE has_status_text) AS events_with_status",
        *(
            f"count(*) FILTER (WHERE status = {status.value}) AS {total_col}"
            for status, total_col in STATUS_TOTALS.items()
        ),
        *(
            f"max({time_col}) FILTER (WHERE meets_stages AND partner_id = {time_col}_by) AS {time_col}"
            for time_col in _STAGE_TIME_COLUMNS
        ),
    ]
    rule_names = [rule_set.value for rule_set in rules]
    rules_expr = explode(lit(rule_names)) if len(rule_names) > 1 else lit(rule_names[0])
    return (
        partner_events(events)
        .withColumns({"rules": rules_expr, "event_month": month_start("event_ts")})
        .withColumns(build_case_columns("pin_code", "month"))
        .withColumns(build_case_columns("meets_stages"))
        .groupBy("order_id", "rules", *_GROUP_KEY)
        .agg(*map(F.expr, agg_exprs))
        .withColumns(build_case_columns("count_weight", "time_weight"))
    )


def _aggregate_contributions(contributions: DataFrame, *extra_keys: str) -> DataFrame:
    sum_exprs = {
        "orders": "int(order_id IS NOT NULL)",
        "events": "events",
        "events_with_status": "events_with_status",
    }
    sum_exprs |= {
        f"{total_col}_sum": f"count_weight * {total_col}"
        for total_col in STATUS_TOTALS.values()
    }
    for time_col in _STAGE_TIME_COLUMNS:
        sum_exprs |= {
            f"{time_col}_sum": f"time_weight * {time_col}",
            f"{time_col}_weight": f"time_weight * int({time_col} IS NOT NULL)",
        }
    signed_exprs = {name: f"sign * {expr}" for name, expr in sum_exprs.items()}
    tallies = contributions.groupBy(*_GROUP_KEY, *extra_keys).agg(*sums(**signed_exprs))
    return tallies.select("*", *calendar_period("month")).drop("month")
