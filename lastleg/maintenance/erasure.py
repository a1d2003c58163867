"""Erase inactive customers from every table in a warehouse folder that references them.

Tables are discovered at runtime and matched by their columns, so tables added by later jobs are also covered.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, collect_set, explode, expr, lit

from lastleg.maintenance.export import get_exported_summary
from lastleg.maintenance.refresh import REQUESTOR_SUMMARY
from lastleg.maintenance.retention import (
    Erasure,
    ErasureLog,
    nullify_customer_values,
    customer,
    inactive_customers,
)
from lastleg.maintenance.staging import StagingLog
from lastleg.maintenance.warehouse import (
    published_summaries,
    scan_folders,
    stored_tables,
)
from lastleg.operators.joins import KeySet
from lastleg.sources.files import Location
from lastleg.sources.keyed_table import get_current_rows
from lastleg.sources.published import PublishedFolder
from lastleg.sources.scratch import materialize, scratch_scope
from lastleg.sources.splits import read_in_small_splits, small_shuffle_reads
from lastleg.sources.table import Table

logger = logging.getLogger(__name__)

ErasureTarget = Table | PublishedFolder


class IncompleteErasureError(RuntimeError):
    """Raised when erased customers are gone from all live tables but remain in `folders` this run may not delete."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"erased ids are left in these folders; remove them and run again: {', '.join(folders)}"
        )
        self.folders = folders


@dataclass(frozen=True)
class _RequestorReference:
    """How tables with these `columns` reference requestors. `ids` holds the SQL expressions that extract the IDs.

    If `clears` is set, that column is nulled in an erased customer's rows. Otherwise the rows are deleted.
    """

    columns: set[str]
    ids: Sequence[str]
    clears: str | None = None


# The requestor is the first CSV field: quoted (possibly with export escapes), unquoted, or after an unclosed quote.
_QUOTED_FIELD = (
    """replace(regexp_extract(line_text, '^"((?:[^"]++|"")*+)"'), '""', '"')"""
)
_UNESCAPE_LINE_BREAKS_SQL = r"text -> replace(replace(text, r'\r', '\r'), r'\n', '\n')"
_FIRST_FIELD_EXPRS = (
    _QUOTED_FIELD,
    rf"array_join(transform(split({_QUOTED_FIELD}, r'\\\\'), {_UNESCAPE_LINE_BREAKS_SQL}), '\\')",
    """regexp_extract(line_text, '^"?([^,]*)')""",
)
_CORRECTED_ID_EXPRS = (
    f"if(column_name = 'requestor_id', {column}, NULL)"
    for column in ("spelling", "kept")
)

# All the ways a stored table can reference requestors. The first match applies.
_REQUESTOR_REFERENCES = (
    _RequestorReference(
        {"requestor_id", "event_ts"}, ["requestor_id"], clears="requestor_id"
    ),
    _RequestorReference({"requestor_id"}, ["requestor_id"]),
    _RequestorReference({"column_name", "spelling", "kept"}, list(_CORRECTED_ID_EXPRS)),
    _RequestorReference({"line_text"}, _FIRST_FIELD_EXPRS, clears="line_text"),
)


def erase_inactive_requestors(
    spark: SparkSession, output: str, cutoff: date
) -> Erasure:
    """Erase customers with no staged events on or after the cutoff date. ID matching ignores case and padding.

    Their events are kept with a null requestor, so partner metrics do not change. Their rows are deleted from all
    other tables, and the text of their rejected CSV lines is nulled. The staging log is updated last, so a rerun after
    an interruption can still identify the customers to erase.

    Superseded versions written by this run are deleted. If versions from earlier runs or a streaming checkpoint
    reference an erased customer, this and every later run raises `IncompleteErasureError` listing those folders, until
    their owner deletes them.
    """
    staging = StagingLog.existing(spark, output)
    erasure_log = ErasureLog(spark, output)
    *other_targets, staging_table = targets = _list_erasure_targets(
        spark, output, last=staging.path
    )
    events = staging.events()
    with small_shuffle_reads(events), scratch_scope():
        inactive_df = materialize(inactive_customers(events, cutoff))
        customer_count, row_count = inactive_df.selectExpr(
            "count(*)", "coalesce(sum(rows), 0)"
        ).first()
        erased_customers = KeySet(inactive_df.select("customer"))
        unerased_folders = []
        if customer_count:
            for target in other_targets:
                _erase_from(target, erased_customers)
            for target in targets:
                unerased_folders += _find_unerased_folders(
                    target,
                    target.superseded()
                    + (staging_table.folders() if target is staging_table else []),
                    erased_customers,
                )
            unerased_folders += _find_stream_state_folders(spark, output, targets)
        erasure = Erasure(
            cutoff.isoformat(), customer_count, row_count, unerased_folders
        )
        if customer_count or cutoff > (erasure_log.cutoff() or date.min):
            erasure_log.add(erasure)
        _erase_from(staging_table, erased_customers)
    logger.info("erased %d customer(s) from %d row(s)", customer_count, row_count)
    recorded_folders = {
        folder for entry in erasure_log.entries() for folder in entry.folders
    }
    if remaining_folders := sorted(
        folder for folder in recorded_folders if Location(spark, folder).exists()
    ):
        raise IncompleteErasureError(remaining_folders)
    return erasure


def _list_erasure_targets(
    spark: SparkSession, output: str, last: str
) -> list[ErasureTarget]:
    """List the tables and published folders that can reference a requestor, ending with the one at path `last`."""
    requestor_export = get_exported_summary(spark, output, REQUESTOR_SUMMARY)
    candidates = [
        *stored_tables(spark, output).values(),
        *published_summaries(spark, output),
        requestor_export,
    ]
    targets = [
        target
        for target in candidates
        if target.exists() and _find_requestor_reference(target.read())
    ]
    return sorted(targets, key=lambda target: target.path == last)


def _find_requestor_reference(df: DataFrame) -> _RequestorReference | None:
    return next(
        (
            reference
            for reference in _REQUESTOR_REFERENCES
            if reference.columns <= set(df.columns)
        ),
        None,
    )


def _select_erased_customer_rows(
    df: DataFrame, erased_customers: KeySet, *columns: str
) -> DataFrame:
    """Select the given columns from rows that reference an erased customer."""
    customer_key = explode(
        array(
            *(customer(expr(id_expr)) for id_expr in _find_requestor_reference(df).ids)
        )
    )
    return erased_customers.among(df.select(*columns, customer_key.alias("customer")))


def _erase_from(target: ErasureTarget, erased_customers: KeySet) -> None:
    """Rewrite the target if any of its files references an erased customer, even if only in a superseded row."""
    is_table = isinstance(target, Table)
    if not _select_erased_customer_rows(target.read(), erased_customers).isEmpty():
        df = _read_live_rows_in_small_splits(target) if is_table else target.read()
        reference = _find_requestor_reference(df)
        for requestor_id in map(expr, reference.ids):
            if reference.clears:
                df = nullify_customer_values(
                    df, reference.clears, requestor_id, erased_customers.keys
                )
            else:
                df = erased_customers.outside(
                    df.withColumn("customer", customer(requestor_id))
                )
        target.replace(df.drop("customer"))
    if is_table:
        target.discard_superseded()
    else:
        target.finish()


def _read_live_rows_in_small_splits(table: Table) -> DataFrame:
    """Read current rows in small splits, since each is rewritten as one row group that readers cannot parallelise."""
    return read_in_small_splits(
        table.spark, lambda session: get_current_rows(Table.open(session, table.path))
    )


def _find_unerased_folders(
    target: ErasureTarget, folders: list[str], erased_customers: KeySet
) -> list[str]:
    """Return the URIs of folders that reference an erased customer or contain partially written files."""
    uris = {folder: Location(target.spark, folder).address() for folder in folders}
    incomplete_uris = [
        uris[folder]
        for folder in folders
        if Location(target.spark, f"{folder}/_temporary").exists()
    ]
    folder_dfs = [
        scan_folders(target, [folder]).withColumn("folder", lit(uris[folder]))
        for folder in folders
    ]
    if not folder_dfs:
        return []
    matched_df = _select_erased_customer_rows(
        reduce(DataFrame.union, folder_dfs), erased_customers, "folder"
    )
    return incomplete_uris + matched_df.agg(collect_set("folder")).first()[0]


def _find_stream_state_folders(
    spark: SparkSession, output: str, targets: list[ErasureTarget]
) -> list[str]:
    """Return the targets' stateful checkpoints. State cannot be searched or rewritten, so all count as unerased."""
    checkpoints = [
        f"{output}/checkpoints/{target.path.rpartition('/')[2]}" for target in targets
    ]
    return [
        Location(spark, path).address()
        for path in checkpoints
        if Location(spark, f"{path}/state").exists()
    ]
