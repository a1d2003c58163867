"""Streaming writes to tables with exactly-once semantics."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode
from pyspark.sql.streaming import StreamingQuery

from lastleg.maintenance.incremental import IncrementalTarget, IncrementalOrderTarget
from lastleg.session import default_settings
from lastleg.sources.files import Location
from lastleg.sources.periods import day_period
from lastleg.sources.scratch import materialize, scratch_scope
from lastleg.sources.table import Batch, Table

# State is never evicted, so use RocksDB to let it grow beyond the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 1
_MAX_APPENDS = 32


@dataclass(frozen=True)
class LiveTable:
    """A result table and the streaming queries that update it. `read` returns the current snapshot."""

    read: Callable[[], DataFrame]
    queries: Sequence[StreamingQuery]

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate and return the result. If one fails, stop the rest and raise its error."""
        active_queries = list(self.queries)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class Sink:
    """The output directory for a job's tables and checkpoints. Reusing a directory resumes the job.

    If `every` is set, it is the trigger interval and the job runs until stopped. Otherwise the job processes all
    available data and terminates.
    """

    spark: SparkSession
    folder: str
    every: str | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, Batch], None],
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to `batch_handler`.

        The handler must be idempotent, skipping batches it has already applied. Each batch carries the query ID of
        its checkpoint. If the checkpoint is lost but the tables remain, they raise `BatchOriginMismatch` rather than
        mistake the restarted batch IDs for replays.
        """
        checkpoint_path = f"{self.folder}/checkpoints/{name}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(
                Location(self.spark, f"{checkpoint_path}/metadata").read_text()
            )["id"]
            # Materialize the batch to read the source only once and run downstream steps in a session with AQE.
            with scratch_scope():
                batch_handler(
                    materialize(batch_df, self.spark), Batch(name, batch_id, query_id)
                )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with default_settings(self.spark, _ROCKSDB_STATE_SETTINGS):
            return writer.start(checkpointLocation=checkpoint_path)

    def maintain(
        self,
        name: str,
        stream_df: DataFrame,
        table_factory: Callable[[SparkSession, str], IncrementalTarget],
    ) -> LiveTable:
        """Merge each micro-batch into the named table."""
        table = table_factory(self.spark, f"{self.folder}/{name}")
        return LiveTable(table.read, [self.start(name, stream_df, table.apply)])

    def maintain_by_order(
        self,
        name: str,
        events: DataFrame,
        table_factory: Callable[[SparkSession, str], IncrementalOrderTarget],
        key_columns: Sequence[str] = ("order_id",),
    ) -> LiveTable:
        """Like `maintain`, but also pass the table every day on which the micro-batch's orders have had events.

        Spark's state store tracks the days for each key whose first column is not null. An order spans only a few
        days and partial aggregation runs first, so even a hot key from a stuck app causes no large state or skew.
        """
        table = table_factory(self.spark, f"{self.folder}/{name}")

        def apply_batch(batch_df: DataFrame, batch: Batch) -> None:
            days = (
                batch_df.select(explode("days").alias("day"))
                .agg(collect_set("day"))
                .first()[0]
            )
            table.apply(
                batch_df.filter(col("days").isNull()).select(events.columns),
                batch,
                days,
            )

        order_days = (
            events.dropna(subset=key_columns[0])
            .groupBy(*key_columns)
            .agg(collect_set(day_period("event_ts")).alias("days"))
        )
        return LiveTable(
            table.read,
            [
                self.start(
                    name,
                    order_days.unionByName(events, allowMissingColumns=True),
                    apply_batch,
                )
            ],
        )


def make_batch_appender(table: Table) -> Callable[[DataFrame, Batch], None]:
    """Return a batch handler that appends each micro-batch to `table` and periodically compacts small files."""
    return lambda batch_df, batch: table.append(batch_df, batch, _MAX_APPENDS)
