"""Event history that incremental jobs use to update previously published results."""

from pyspark.sql import Column, DataFrame, SparkSession

from lastleg.operators.joins import KeySet
from lastleg.sources.periods import PERIOD, Periods, read_pruned
from lastleg.sources.scratch import materialize
from lastleg.sources.table import Batch, Table


class EventHistory:
    """Stores the events of the batches a job has completed.

    Events are partitioned by `period`, if given, and sorted by the lookup `key`.

    A job records a batch here as its last step. If it fails earlier, the retry sees the same history and computes
    the same changes, which are skipped by tables that already applied them. Once a period exceeds `max_batches`,
    the newest batches are compacted so that a stream does not have to read many small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: Column | None = None,
        key: str = "order_id",
        max_batches: int = 16,
    ):
        self._layout = {} if period is None else {PERIOD: period}
        self._table = Table(spark, path, list(self._layout), [key])
        self._max_batches = max_batches

    def has_recorded(self, batch: Batch) -> bool:
        return self._table.has_applied(batch)

    def record(self, events: DataFrame, batch: Batch) -> None:
        self._table.append(events.withColumns(self._layout), batch, self._max_batches)
        self._table.discard_superseded()

    def matching(self, lookup_keys: DataFrame, periods: Periods = None) -> DataFrame:
        """Return historical events in the given periods that match a row of `lookup_keys` on all its columns."""
        key_set = KeySet(lookup_keys)
        return materialize(
            key_set.among(read_pruned(self._table, key_set.keys, periods).drop(PERIOD))
        )

    def with_earlier(
        self, new_events: DataFrame, lookup_keys: DataFrame, periods: Periods = None
    ) -> DataFrame:
        """Union a batch's events with the `matching` historical events, if any history exists."""
        if not self._table.exists():
            return new_events
        return new_events.unionByName(self.matching(lookup_keys, periods))
