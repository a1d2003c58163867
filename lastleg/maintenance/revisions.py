"""Append loads to the staging log, or roll one back, and update the affected summary groups.

Those groups are recomputed from the log itself, so there is no separate state to keep in sync and revisions are
idempotent. Pending loads share one scan of the log, after which each load's cost depends only on what its own orders
change. The full log is never shuffled, and only the files of the affected months are rewritten.

Each summary records the log state it reflects, and the log is updated last. A rerun after an interruption therefore
skips up-to-date summaries, and a summary that has fallen behind the log is rebuilt instead of updated incrementally.
"""

from collections.abc import Callable, Collection, Sequence
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from lastleg.functions.clock import calendar_period
from lastleg.maintenance import refresh
from lastleg.maintenance.refresh import (
    PARTNER_SUMMARY,
    REQUESTOR_SUMMARY,
    SUMMARIES,
    summary_table,
)
from lastleg.maintenance.staging import StagingLog, iter_feed_loads, withdrawal
from lastleg.operators.events import partner_events, requestor_events
from lastleg.operators.joins import KeySet, filter_by_keys, prefilter_by_keys
from lastleg.operators.orders import ORDER_KEY, fact_changes, signed_facts
from lastleg.operators.partner_summary import (
    partner_tallies,
    summarise_tallies,
    tally_changes,
)
from lastleg.operators.requestor_summary import summarise_orders
from lastleg.schema import EVENT_COLUMNS, PARTNER_KEY, REQUESTOR_KEY, Rules
from lastleg.sources.periods import in_months, month_period
from lastleg.sources.scratch import materialize, scratch_scope
from lastleg.sources.table import Batch

# Longer backlogs are split across several scans to limit the size of query plans and intermediate results.
_LOADS_PER_SCAN = 8


@dataclass(frozen=True)
class _SummarySpec:
    """The keys and transformations that define a summary under `Rules.CODED`.

    An order contributes only to groups that contain one of its `counted` events. Events that fail the `in_order`
    predicate are treated as standalone. `shares` computes the contributions of complete orders to their groups, and
    `changes` computes the deltas that new events make to those contributions.
    """

    key: Sequence[str]
    order_key: Sequence[str]
    in_order: str
    counted: Callable[[DataFrame], DataFrame]
    shares: Callable[[DataFrame], DataFrame]
    changes: Callable[[DataFrame, DataFrame], DataFrame]
    summarise: Callable[[DataFrame], DataFrame]
    publish: Callable[..., refresh.RefreshResult]

    def in_groups(self, events: DataFrame) -> DataFrame:
        return self.counted(events).select("*", *calendar_period("event_ts"))

    def of_same_orders(self, events: DataFrame, changed_events: DataFrame) -> DataFrame:
        return materialize(
            filter_by_keys(
                events, changed_events.filter(self.in_order).select(*self.order_key)
            )
        )

    def search(
        self, events: DataFrame, changed_events: DataFrame
    ) -> tuple[DataFrame, KeySet, DataFrame]:
        """Return the changed orders' events, the groups they can affect, and all contributions to those groups.

        Orders that are false positives of the prefilter are included with all their events. They contribute only to
        other groups, whose contributions are incomplete.
        """
        history = self.of_same_orders(events, changed_events)
        groups = KeySet(
            self.in_groups(history.unionByName(changed_events)).select(*self.key)
        )
        candidate_events = prefilter_by_keys(
            self.in_groups(
                events.filter(in_months("event_ts", _affected_months(groups)))
            ),
            groups.keys,
        )
        return (
            history,
            groups,
            materialize(
                self.shares(
                    prefilter_by_keys(events, candidate_events.select(*self.order_key))
                )
            ),
        )


_SUMMARY_SPECS = {
    PARTNER_SUMMARY: _SummarySpec(
        PARTNER_KEY,
        ["order_id"],
        "order_id IS NOT NULL",
        partner_events,
        partial(partner_tallies, rules=Rules.CODED),
        partial(tally_changes, rules=Rules.CODED),
        partial(summarise_tallies, rules=Rules.CODED),
        refresh.publish_partners,
    ),
    REQUESTOR_SUMMARY: _SummarySpec(
        REQUESTOR_KEY,
        ORDER_KEY,
        "true",
        requestor_events,
        signed_facts,
        fact_changes,
        partial(summarise_orders, signed=True),
        refresh.publish_requestors,
    ),
}


class _LoadBacklog:
    """Applies pending loads one at a time, scanning the log once per summary for the `events` of all the loads."""

    def __init__(self, output: str, events: DataFrame):
        self._output, self._events = output, events
        self._history: dict[str, DataFrame] = {}
        self._shares: dict[str, DataFrame] = {}

    def revise(
        self, staged_events: DataFrame, new_events: DataFrame, name: str, basis: str
    ) -> None:
        """Apply the next load to a summary that currently reflects `staged_events`."""
        spec = _SUMMARY_SPECS[name]
        if name not in self._shares:
            self._history[name], _, self._shares[name] = spec.search(
                staged_events, self._events
            )
        deltas = materialize(
            spec.changes(
                spec.of_same_orders(self._history[name], new_events), new_events
            )
        )
        self._history[name] = self._history[name].unionByName(new_events)
        self._shares[name] = self._shares[name].unionByName(deltas)
        with scratch_scope():
            _replace_groups(
                self._output,
                name,
                KeySet(deltas.select(*spec.key)),
                self._shares[name],
                basis,
            )


def append_loads(
    feed: DataFrame, output: str, summaries: Collection[str] = SUMMARIES
) -> None:
    """Append the feed's new loads in ascending order and keep every published summary up to date.

    Any of the given summaries that are missing are built first. Withdrawn loads are not reapplied.
    """
    spark = feed.sparkSession
    staging = StagingLog(spark, output)
    _build_missing_summaries(spark, output, summaries)
    pending_loads = [
        (events, batch)
        for events, batch in iter_feed_loads(feed)
        if not staging.has_applied(batch)
    ]
    for loads in batched(pending_loads, _LOADS_PER_SCAN):
        # `staging.admitted` only nulls requestor IDs, so the raw loads cover every order and group they can affect.
        backlog = _LoadBacklog(
            output,
            reduce(
                DataFrame.union, (events.select(*EVENT_COLUMNS) for events, _ in loads)
            ),
        )
        with scratch_scope():
            for events, batch in loads:
                load_df = staging.admitted(events)
                staged_events, new_events = staging.events(), load_df.select(
                    *EVENT_COLUMNS
                )
                _sync_summaries(
                    output,
                    staged_events.union(new_events),
                    batch,
                    partial(backlog.revise, staged_events, new_events),
                )
                staging.append(load_df, batch)
    _sync_summaries(output, staging.events())


def withdraw_load(spark: SparkSession, output: str, load_no: int) -> None:
    """Roll back a load from the log and all published summaries. Unknown or already withdrawn loads are ignored."""
    staging = StagingLog.existing(spark, output)
    _build_missing_summaries(spark, output, SUMMARIES)
    if staging.holds_load(load_no):
        is_in_load = col("load_no").eqNullSafe(load_no)
        withdrawn, remaining = (
            staging.read().filter(predicate).select(*EVENT_COLUMNS)
            for predicate in (is_in_load, ~is_in_load)
        )
        _sync_summaries(
            output,
            remaining,
            withdrawal(load_no),
            partial(_retract_events, output, withdrawn, remaining),
        )
        staging.withdraw_load(load_no)
    _sync_summaries(output, staging.events())


def _build_missing_summaries(
    spark: SparkSession, output: str, summaries: Collection[str]
) -> None:
    staging = StagingLog(spark, output)
    missing = [
        name for name in summaries if not summary_table(spark, output, name).exists()
    ]
    refresh.refresh_summaries(staging.events(), output, missing, basis=staging.state())


def _sync_summaries(
    output: str,
    events: DataFrame,
    batch: Batch | None = None,
    update_summary: Callable[[str, str], None] | None = None,
) -> None:
    """Sync the published summaries with `events`, the contents of the log after `batch` adds or removes events.

    `update_summary` is called with the name and new basis of each summary that is behind by only this batch.
    """
    spark = events.sparkSession
    staging, jobs = StagingLog(spark, output), []
    current_state = staging.state()
    target_state = staging.state(batch)
    for name in SUMMARIES:
        for rules in Rules:
            table = summary_table(spark, output, name, rules)
            table.finish()
            if not table.exists() or table.basis() == target_state:
                continue
            if table.basis() == current_state and rules is Rules.CODED:
                # Copy the context to propagate the caller's scratch scope to the job's thread.
                jobs.append(
                    partial(copy_context().run, update_summary, name, target_state)
                )
            else:
                jobs.append(
                    partial(
                        refresh.refresh_summaries,
                        events,
                        output,
                        [name],
                        rules,
                        basis=target_state,
                    )
                )
    refresh.run_concurrently(events, jobs)


@scratch_scope()
def _retract_events(
    output: str, withdrawn: DataFrame, remaining: DataFrame, name: str, basis: str
) -> None:
    _, groups, contributions = _SUMMARY_SPECS[name].search(remaining, withdrawn)
    _replace_groups(output, name, groups, contributions, basis)


def _replace_groups(
    output: str, name: str, groups: KeySet, contributions: DataFrame, basis: str
) -> None:
    spark = contributions.sparkSession
    spec = _SUMMARY_SPECS[name]
    months = _affected_months(groups)
    updated_df = spec.summarise(groups.among(contributions))
    existing_df = summary_table(spark, output, name).read(months)
    if name == REQUESTOR_SUMMARY and refresh.NULL_MONTH_PERIOD in months:
        existing_df = existing_df.unionByName(
            refresh.undated_table(spark, output).read()
        )
    spec.publish(
        groups.outside(existing_df).unionByName(updated_df),
        output,
        Rules.CODED,
        months,
        basis,
    )


def _affected_months(groups: KeySet) -> list[int]:
    return groups.keys.agg(collect_set(month_period())).first()[0]
