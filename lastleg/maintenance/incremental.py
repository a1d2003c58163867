"""Incremental tables that merge each batch of events instead of being rebuilt.

Each has `apply(events, batch)` and `read()`. Batches may contain late, duplicate or out-of-order events, and
already applied batches are skipped, so the same classes serve weekly loads and live streams. The result is stored at
`path`, and the state needed to update it in a sibling table.

Summaries are partitioned by month and event history by day, and a batch reads only the partitions it affects. Order IDs
carry no time information, so `apply` also takes the `days` on which the batch's orders have events. Streams track these
in Spark's state store. Batch loads do not know them and need one scan by order ID instead.
"""

from collections.abc import Collection
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from lastleg.functions.clock import calendar_period
from lastleg.maintenance.history import EventHistory
from lastleg.maintenance.staging import OPENING_LOG, iter_feed_loads
from lastleg.operators.events import order_events, timed_events, with_catalog_entry
from lastleg.operators.funnel import DELIVERY_FUNNEL, funnel_events
from lastleg.operators.joins import join_null_safe
from lastleg.operators.keys import validate_key
from lastleg.operators.orders import (
    ORDER_KEY,
    combine_progress,
    facts_from_progress,
    order_progress,
)
from lastleg.operators.partner_summary import (
    merge_tallies,
    partner_tallies,
    tally_changes,
    with_published_columns,
)
from lastleg.operators.requestor_summary import filter_dated, summarise_orders
from lastleg.operators.stages import stage_metrics
from lastleg.schema import (
    DELIVERY_STATISTICS,
    EVENT_COLUMNS,
    PARTNER_KEY,
    REQUESTOR_KEY,
    Rules,
)
from lastleg.sources.declared import conform_to_schema
from lastleg.sources.keyed_table import KeyedTable
from lastleg.sources.periods import day_period, month_period, days_to_months
from lastleg.sources.scratch import materialize, scratch_scope
from lastleg.sources.table import Batch

Days = Collection[int] | None


class IncrementalTarget(Protocol):
    """A persisted result that is updated one batch at a time."""

    def apply(self, events: DataFrame, batch: Batch) -> None: ...

    def read(self) -> DataFrame: ...


class IncrementalOrderTarget(IncrementalTarget, Protocol):
    """A target that looks up the history of a batch's orders and accepts `days` for partition pruning."""

    def apply(self, events: DataFrame, batch: Batch, days: Days = None) -> None: ...


def merge_feed(
    target: IncrementalTarget, opening_log: DataFrame, feed: DataFrame
) -> DataFrame:
    """Apply the opening log and then each load in the feed, skipping those already applied, and return the result."""
    for events, batch in [(opening_log, OPENING_LOG), *iter_feed_loads(feed)]:
        with scratch_scope():
            target.apply(events.select(*EVENT_COLUMNS), batch)
    return target.read()


class StageMetrics:
    """The stage metrics table. A batch replaces its orders' stages, which may also update or delete existing rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._stages = KeyedTable(spark, path, ["order_id"])
        self._history = EventHistory(spark, f"{path}_events", day_period("event_ts"))

    def read(self) -> DataFrame:
        return self._stages.read()

    def apply(self, events: DataFrame, batch: Batch, days: Days = None) -> None:
        if self._history.has_recorded(batch):
            return
        new_events = funnel_events(events, DELIVERY_FUNNEL)
        order_ids = new_events.select("order_id").distinct()
        self._stages.upsert(
            stage_metrics(self._history.with_earlier(new_events, order_ids, days)),
            batch,
            clear=order_ids,
        )
        self._history.record(new_events, batch)


class PartnerSummary:
    """The partner summary, stored with its underlying tallies (partial aggregates).

    A batch adds its orders' new contributions and subtracts their previous ones. Only the affected groups are
    written, and the other orders in those groups are not read.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules):
        self._rules = rules
        self._summary = KeyedTable(spark, path, PARTNER_KEY, period=month_period())
        self._history = EventHistory(spark, f"{path}_events", day_period("event_ts"))

    def read(self) -> DataFrame:
        return self._summary.read().select(DELIVERY_STATISTICS.names)

    def apply(self, events: DataFrame, batch: Batch, days: Days = None) -> None:
        if not self._summary.exists():
            self._summary.replace(
                self._published(partner_tallies(events, self._rules)), batch
            )
        elif not self._summary.has_applied(batch):
            prior_events = self._history.matching(
                order_events(events).select("order_id"), days
            )
            self._add(tally_changes(prior_events, events, self._rules), batch)
        self._history.record(events, batch)

    def _add(self, deltas: DataFrame, batch: Batch) -> None:
        deltas = materialize(deltas)
        existing_df = self._summary.matching(
            deltas.select(*PARTNER_KEY), month_period()
        )
        tallies = merge_tallies(
            deltas.unionByName(existing_df.selectExpr(*deltas.columns))
        )
        self._summary.upsert(
            self._published(tallies.filter("events > 0")),
            batch,
            clear=deltas.filter("events < 0"),
        )

    def _published(self, tallies: DataFrame) -> DataFrame:
        storage_schema = StructType(
            [*DELIVERY_STATISTICS, *tallies.drop(*PARTNER_KEY).schema]
        )
        return conform_to_schema(
            with_published_columns(tallies, self._rules), storage_schema
        )


class RequestorSummary:
    """The requestor summary under `Rules.CODED`, backed by a state table with one row per order.

    A batch is merged into its orders' rows. The previous and current requestor-months of those orders are then
    re-aggregated, and any left without orders are deleted. No historical events are read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._summary = KeyedTable(spark, path, REQUESTOR_KEY, period=month_period())
        self._orders = KeyedTable(
            spark, f"{path}_orders", [*REQUESTOR_KEY, "order_id"], period=month_period()
        )

    def read(self) -> DataFrame:
        return self._summary.read()

    def apply(self, events: DataFrame, batch: Batch, days: Days = None) -> None:
        if not self._orders.exists():
            orders = materialize(_with_order_month(order_progress(events)))
            self._summary.replace(_validated_summary(orders), batch)
            self._orders.replace(orders, batch)
        elif not self._orders.has_applied(batch):
            existing_orders = materialize(
                self._orders.matching(events.select(*ORDER_KEY), days_to_months(days))
            )
            partial_progress = existing_orders.unionByName(
                order_progress(events), allowMissingColumns=True
            )
            self._revise(existing_orders, combine_progress(partial_progress), batch)

    def _revise(
        self, existing_orders: DataFrame, progress: DataFrame, batch: Batch
    ) -> None:
        """Recompute the affected summary rows and upsert the orders' new progress."""
        updated_orders = materialize(_with_order_month(progress))
        affected_keys = (
            filter_dated(existing_orders.unionByName(updated_orders))
            .select(*REQUESTOR_KEY)
            .distinct()
        )
        group_orders = self._orders.matching(affected_keys, month_period())
        unchanged_orders = join_null_safe(
            group_orders, existing_orders.select(*ORDER_KEY), ORDER_KEY, "left_anti"
        )
        # An upsert replaces by key, so validating these rows is enough to preserve the table's key constraint.
        self._summary.upsert(
            _validated_summary(unchanged_orders.unionByName(updated_orders)),
            batch,
            clear=affected_keys,
        )
        # Write the orders last so that a retry can still find their previous months.
        self._orders.upsert(updated_orders, batch, clear=existing_orders)


def _validated_summary(orders: DataFrame) -> DataFrame:
    summary_df = materialize(
        summarise_orders(filter_dated(facts_from_progress(orders)))
    )
    validate_key(summary_df, REQUESTOR_KEY)
    return summary_df


def _with_order_month(progress: DataFrame) -> DataFrame:
    return progress.select("*", *calendar_period("placed_at"))


class OrderStates:
    """Each order's current status, taken from its latest event with a known status, regardless of arrival order."""

    # The current event is the one with the maximum struct of these fields, compared in order.
    _CURRENT = (
        "last_event_at",
        "status_rank",
        "partner_id",
        "pin_code",
        "status_name",
        "is_final",
    )
    _COLUMNS = (
        "order_id",
        "status_name",
        "is_final",
        "partner_id",
        "pin_code",
        "first_event_at",
        "last_event_at",
    )

    def __init__(self, spark: SparkSession, path: str, catalog: DataFrame):
        self._catalog = catalog
        self._states = KeyedTable(spark, path, ["order_id"])

    def read(self) -> DataFrame:
        return self._states.read().select(*self._COLUMNS)

    def apply(self, events: DataFrame, batch: Batch) -> None:
        if self._states.has_applied(batch):
            return
        known_status_events = with_catalog_entry(
            timed_events(events), self._catalog, "inner"
        )
        states = known_status_events.withColumns(
            dict.fromkeys(["first_event_at", "last_event_at"], col("event_ts"))
        )
        if self._states.exists():
            existing_states = self._states.matching(
                known_status_events.select("order_id")
            )
            states = existing_states.unionByName(states.select(existing_states.columns))
        merged_states = states.groupBy("order_id").agg(
            F.min("first_event_at").alias("first_event_at"),
            F.max(struct(*self._CURRENT)).alias("current"),
        )
        self._states.upsert(
            merged_states.select("order_id", "first_event_at", "current.*"), batch
        )
