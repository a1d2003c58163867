"""The staging log table and ingestion of feed loads and CSV exports into it.

Rows are not cleaned or deduplicated on ingestion. Each row records its source in `load_no` or `file_name`.
"""

import hashlib
import logging
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from lastleg.maintenance.retention import (
    ErasureLog,
    nullify_customer_values,
    inactive_customers,
)
from lastleg.operators.joins import filter_by_keys, join_lookup
from lastleg.reports.quality import duplicate_exports
from lastleg.schema import EVENT_COLUMNS, EVENTS, STAGING
from lastleg.sources.csv_lines import bad_lines, get_valid_events
from lastleg.sources.declared import conform_to_schema, require_schema
from lastleg.sources.scratch import scratch_scope
from lastleg.sources.splits import read_in_small_splits
from lastleg.sources.table import Batch, Table, create_empty_df, overwrite_table
from lastleg.sources.uploads import UploadFolder

logger = logging.getLogger(__name__)

OPENING_LOG = Batch("opening log")
_UPLOADS = "uploads"


def iter_feed_loads(
    feed: DataFrame, *extra_columns: str
) -> Iterator[tuple[DataFrame, Batch]]:
    """Yield `(events, batch)` for each load in order. The events include `load_no` and any extra columns."""
    for (load_no,) in sorted(feed.select("load_no").distinct().collect()):
        yield feed.filter(col("load_no") == load_no).select(
            *EVENT_COLUMNS, "load_no", *extra_columns
        ), _batch_for_load(load_no)


def _batch_for_load(load_no: int) -> Batch:
    return Batch(f"load {load_no}")


def withdrawal(load_no: int) -> Batch:
    return Batch(f"withdrawal of load {load_no}")


class StagingLog:
    """A warehouse's staging event table, with an audit trail of loaded and rejected exports."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self.path = f"{output}/staging"
        self._table = Table(spark, self.path)
        self._verdicts = Table(
            spark, f"{output}/upload_verdicts", partition_by=["upload_no"]
        )
        self._rejects = Table(
            spark, f"{output}/upload_rejects", partition_by=["upload_no"]
        )
        self._erasures = ErasureLog(spark, output)

    @classmethod
    def existing(cls, spark: SparkSession, output: str) -> "StagingLog":
        """Open a log for corrections. Raise if it is missing, so a mistyped path is not treated as an empty log."""
        staging = cls(spark, output)
        if not staging._table.exists():
            raise FileNotFoundError(f"no table has been written at {staging.path}")
        return staging

    def read(self) -> DataFrame:
        """Return all rows loaded so far."""
        if not self._table.exists():
            return create_empty_df(self._spark, STAGING)
        return read_in_small_splits(
            self._spark, lambda session: Table(session, self.path).read()
        )

    def events(self) -> DataFrame:
        """Return the log with only the six event columns."""
        return self.read().select(*EVENT_COLUMNS)

    def has_applied(self, batch: Batch) -> bool:
        return self._table.has_applied(batch)

    def admitted(self, events: DataFrame) -> DataFrame:
        """Return the events as they would be stored. Raise unless their column types exactly match the schema.

        After an erasure, `requestor_id` is nulled for customers who still have no event on or after its cutoff. This
        stops late or duplicate events from restoring an erased ID, without storing a list of erased customers.
        Customers who order again count as active.
        """
        require_schema(
            events.select([name for name in EVENT_COLUMNS if name in events.columns]),
            EVENTS,
        )
        missing_columns = {
            name: lit(None) for name in STAGING.names if name not in events.columns
        }
        conformed = conform_to_schema(events.withColumns(missing_columns), STAGING)
        if cutoff := self._erasures.cutoff():
            inactive = inactive_customers(self.read().unionByName(conformed), cutoff)
            return nullify_customer_values(
                conformed, "requestor_id", col("requestor_id"), inactive
            )
        return conformed

    def append(self, events: DataFrame, batch: Batch) -> None:
        """Idempotently append a batch of events after passing them through `admitted`."""
        if not self.has_applied(batch):
            self._table.append(self.admitted(events), batch)

    def open_with(self, log: DataFrame) -> None:
        """Initialize the table from an existing log. Subsequent calls are no-ops."""
        self.append(log, OPENING_LOG)

    def append_feed(self, feed: DataFrame) -> None:
        """Append each load in the feed that has not been applied yet."""
        for events, batch in iter_feed_loads(feed):
            self.append(events, batch)

    def state(self, pending_batch: Batch | None = None) -> str:
        """Return a hash of the applied batches, plus `pending_batch` if given, for detecting stale summaries."""
        applied = self._table.applied() | (
            {pending_batch.source: pending_batch.number} if pending_batch else {}
        )
        return hashlib.sha256(repr(sorted(applied.items())).encode()).hexdigest()

    def holds_load(self, load_no: int) -> bool:
        return self._table.has_applied(
            _batch_for_load(load_no)
        ) and not self._table.has_applied(withdrawal(load_no))

    def withdraw_load(self, load_no: int) -> None:
        """Delete a load's rows. The load stays marked as applied, so replaying the feed does not restore it."""
        self._table.delete(col("load_no") == load_no, withdrawal(load_no))

    def load_folder(self, upload_dir: str) -> None:
        """Append the folder's exports that have not been loaded yet, rejecting any file with a bad line.

        Exports are identified by file name. Rejected files are revalidated on the next run, so they can be fixed
        in place.
        """
        loaded = (
            self.verdicts().filter("is_loaded") if self._verdicts.exists() else None
        )
        with scratch_scope():
            folder = UploadFolder(self._spark, upload_dir, skip=loaded)
            if not folder.is_empty():
                self._load(folder.names(), folder.parse_all())

    def verdicts(self) -> DataFrame:
        """Return the record count, bad line count and load status per export and committed run that validated it."""
        return self._finished(self._verdicts)

    def rejected_lines(self) -> DataFrame:
        """Return the bad lines of rejected exports, with the run that found them."""
        return self._finished(self._rejects)

    def _finished(self, audit_table: Table) -> DataFrame:
        return audit_table.read().filter(
            col("upload_no") <= self._table.last_applied(_UPLOADS)
        )

    def _load(self, files: DataFrame, parsed: DataFrame) -> None:
        upload_no = self._table.last_applied(_UPLOADS) + 1
        counts = parsed.groupBy("file_name").agg(
            count("*").alias("records"), count("reason").alias("bad_lines")
        )
        results = (
            files.join(counts, "file_name", "left")
            .fillna(0)
            .withColumn("is_loaded", col("bad_lines") == 0)
        )
        # Rows in the two audit tables become visible only once the append below commits this run. If the run
        # fails before that, the next one reuses the same `upload_no` and overwrites them.
        for audit_table, df in (
            (self._verdicts, results),
            (self._rejects, bad_lines(parsed)),
        ):
            audit_table.replace_partition(
                df.withColumn("upload_no", lit(upload_no)), upload_no=upload_no
            )
        rejected = (
            self._verdicts.read([upload_no])
            .filter(~col("is_loaded"))
            .select("file_name")
        )
        metrics = Observation()
        accepted = join_lookup(
            parsed,
            rejected.observe(metrics, count("*").alias("files")),
            ["file_name"],
            "left_anti",
        )
        self.append(accepted, Batch(_UPLOADS, upload_no))
        if rejected_count := metrics.get["files"]:
            logger.warning(
                "refused %d export(s); their bad lines are in %s",
                rejected_count,
                self._rejects.path,
            )


def quarantine_bad_lines(parsed: DataFrame, output: str) -> DataFrame:
    """Overwrite the quarantine table with the parsed lines that would fail a load, each with its reason."""
    return overwrite_table(bad_lines(parsed), f"{output}/quarantine")


def validate_upload_folder(
    spark: SparkSession, upload_dir: str, log: DataFrame, output: str
) -> DataFrame:
    """Validate each export in a folder without loading it, and quarantine the bad lines.

    The verdict is the first that applies: 'empty' (no records), 'refused' (has a bad line), 'duplicate' (repeats a file
    whose name sorts earlier) or 'ready'. `known_lines` counts the file's valid records that are already in the log.
    """
    folder = UploadFolder(spark, upload_dir)
    parsed = folder.parse_all(keep_text=True)
    first_error = F.min(when(col("reason").isNotNull(), struct("line_no", "reason")))
    quarantine_bad_lines(parsed, output)
    valid_events = get_valid_events(parsed)
    already_loaded = filter_by_keys(
        valid_events, filter_by_keys(log, valid_events.select(*EVENT_COLUMNS))
    )
    file_stats = [
        parsed.groupBy("file_name").agg(
            count("*").alias("record_lines"),
            count("reason").alias("bad_lines"),
            first_error.alias("first"),
        ),
        already_loaded.groupBy("file_name").agg(count("*").alias("known_lines")),
        duplicate_exports(parsed),
    ]
    files = reduce(
        lambda acc, df: acc.join(df, "file_name", "left"), file_stats, folder.names()
    )
    verdict = (
        when(col("record_lines") == 0, "empty")
        .when(col("bad_lines") > 0, "refused")
        .when(col("same_as").isNotNull(), "duplicate")
        .otherwise("ready")
    )
    return files.fillna(0).select(
        "file_name",
        verdict.alias("verdict"),
        "record_lines",
        "bad_lines",
        col("first.line_no").alias("first_bad_line"),
        col("first.reason").alias("first_reason"),
        col("same_as").alias("original_name"),
        "known_lines",
    )
