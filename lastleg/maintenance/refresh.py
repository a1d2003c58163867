"""Rebuild the published summaries from the full staging log. Refreshes are idempotent."""

import logging
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from lastleg.maintenance.staging import StagingLog
from lastleg.operators.keys import validate_key
from lastleg.operators.orders import order_facts
from lastleg.operators.partner_summary import delivery_statistics
from lastleg.operators.requestor_summary import (
    filter_dated,
    summarise_orders,
    top_requestors,
)
from lastleg.schema import (
    DELIVERY_STATISTICS,
    REQUESTOR_KEY,
    REQUESTOR_STATISTICS,
    Rules,
)
from lastleg.sources.published import PublishedSummary, DataSize
from lastleg.sources.scratch import scratch_scope
from lastleg.sources.splits import small_shuffle_reads
from lastleg.sources.table import Table

logger = logging.getLogger(__name__)

PARTNER_SUMMARY = "delivery_statistics"
REQUESTOR_SUMMARY = "requestor_statistics"
SUMMARIES = (PARTNER_SUMMARY, REQUESTOR_SUMMARY)
TOP_REQUESTORS = "top_requestors"
NULL_MONTH_PERIOD = 0

_SCHEMAS = {
    PARTNER_SUMMARY: DELIVERY_STATISTICS,
    REQUESTOR_SUMMARY: REQUESTOR_STATISTICS,
}


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh: the published rows and the counts written (`groups`) and quarantined (`set_aside`).

    `freed` measures the data replaced and deleted. `left` measures data from earlier runs that its owner must delete.
    """

    rows: DataFrame
    groups: int
    set_aside: int
    freed: DataSize
    left: DataSize


def table_name(name: str, rules: Rules) -> str:
    """Return the table name for a rule set. Each rule set has its own tables so that metrics are never mixed."""
    return name if rules is Rules.CODED else f"{name}_{rules.value}"


def summary_table(
    spark: SparkSession, output: str, name: str, rules: Rules = Rules.CODED
) -> PublishedSummary:
    """Return a summary's only stored copy, which refreshes, loads, backfills, withdrawals and erasures all update."""
    return PublishedSummary(spark, output, table_name(name, rules), _SCHEMAS[name])


def undated_table(
    spark: SparkSession, output: str, rules: Rules = Rules.CODED
) -> Table:
    """Return the quarantine table for requestor summary rows with a null month."""
    return Table(spark, f"{output}/{table_name(REQUESTOR_SUMMARY, rules)}_undated")


def refresh_delivery_statistics(
    events: DataFrame, output: str, rules: Rules = Rules.CODED, basis: str | None = None
) -> RefreshResult:
    """Rebuild the partner summary. If the events come from the staging log, `basis` is that log's state."""
    with scratch_scope():
        return publish_partners(
            delivery_statistics(events, rules), output, rules, basis=basis
        )


def refresh_requestor_statistics(
    events: DataFrame,
    output: str,
    rules: Rules = Rules.CODED,
    strict: bool = False,
    same_id: Column | None = None,
    basis: str | None = None,
    with_top: bool = False,
) -> RefreshResult:
    """Rebuild the requestor summary, writing it once and validating its key before publishing.

    Orders with no timestamps produce rows with a null month. These are quarantined in a separate table, unless
    `strict` is set, in which case `KeyViolation` is raised and the summary is left unchanged. If `same_id` is given,
    key validation treats requestors with the same value of that expression as one requestor.
    """

    def check_key(written_df: DataFrame) -> None:
        df = written_df if strict else filter_dated(written_df)
        validate_key(
            df if same_id is None else df.withColumn("requestor_id", same_id),
            REQUESTOR_KEY,
        )

    with small_shuffle_reads(events), scratch_scope():
        summary_df = summarise_orders(order_facts(events, rules))
        return publish_requestors(
            summary_df, output, rules, basis=basis, audit=check_key, with_top=with_top
        )


def publish_partners(
    rows: DataFrame,
    output: str,
    rules: Rules,
    months: Collection[int] | None = None,
    basis: str | None = None,
) -> RefreshResult:
    """Overwrite the given months of the partner summary, or the whole summary if `months` is None."""
    table = summary_table(rows.sparkSession, output, PARTNER_SUMMARY, rules)
    with small_shuffle_reads(rows), table.replacing(rows, months, basis) as draft:
        # The count is read from the file footers.
        group_count = draft.rows().count()
    return _register_refresh_result(table, group_count, 0, draft.freed)


def publish_requestors(
    rows: DataFrame,
    output: str,
    rules: Rules,
    months: Collection[int] | None = None,
    basis: str | None = None,
    audit: Callable[[DataFrame], None] = lambda written_df: validate_key(
        filter_dated(written_df), REQUESTOR_KEY
    ),
    with_top: bool = False,
) -> RefreshResult:
    """Overwrite the given months of the requestor summary, or all of them, and quarantine its undated rows.

    The top-ten table is also rebuilt if it exists or `with_top` is set. The summary is committed last, so a rerun
    after an interruption does not wrongly treat the two side tables as up to date.
    """
    spark = rows.sparkSession
    table = summary_table(spark, output, REQUESTOR_SUMMARY, rules)
    quarantine = undated_table(spark, output, rules)
    top_table = Table(spark, f"{output}/{table_name(TOP_REQUESTORS, rules)}")
    with small_shuffle_reads(rows), table.replacing(rows, months, basis) as draft:
        audit(written_df := draft.rows())
        group_count, quarantined_count = written_df.selectExpr(
            "count(month_of_order)", "count_if(month_of_order IS NULL)"
        ).first()
        if months is None or NULL_MONTH_PERIOD in months:
            quarantine.replace(draft.take_out(NULL_MONTH_PERIOD))
        if with_top or top_table.exists():
            top_table.replace(top_requestors(draft.whole()))
    for side_table in (quarantine, top_table):
        side_table.discard_superseded()
    if quarantined_count:
        logger.warning(
            "set aside %d row(s) without a month in %s",
            quarantined_count,
            quarantine.path,
        )
    return _register_refresh_result(table, group_count, quarantined_count, draft.freed)


def refresh_summaries(
    events: DataFrame,
    output: str,
    summaries: Collection[str] = SUMMARIES,
    rules: Rules = Rules.CODED,
    strict: bool = False,
    basis: str | None = None,
) -> list[RefreshResult]:
    """Rebuild the selected summaries and the top-ten table. A summary that fails validation is left unchanged."""
    jobs = {
        PARTNER_SUMMARY: refresh_delivery_statistics,
        REQUESTOR_SUMMARY: partial(
            refresh_requestor_statistics, strict=strict, with_top=True
        ),
    }
    selected = [
        partial(job, events, output, rules, basis=basis)
        for name, job in jobs.items()
        if name in summaries
    ]
    return run_concurrently(events, selected)


def run_concurrently[T](events: DataFrame, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs on `events` concurrently and wait for all their results."""
    inherit_session = inheritable_thread_target(events.sparkSession)
    with small_shuffle_reads(events), ThreadPoolExecutor() as pool:
        return [
            future.result()
            for future in [pool.submit(inherit_session(job)) for job in jobs]
        ]


def full_refresh(
    spark: SparkSession,
    upload_dir: str | None,
    output: str,
    opening_log: DataFrame | None = None,
    summaries: Collection[str] = SUMMARIES,
    rules: Rules = Rules.CODED,
    strict: bool = False,
) -> DataFrame:
    """Load new CSV exports, rebuild the selected summaries and the top-ten table, and return `stored_counts`.

    Each step commits independently and is idempotent, so an interrupted run can be recovered by rerunning it.
    """
    if unknown := set(summaries) - set(SUMMARIES):
        raise ValueError(f"no such summary: {', '.join(sorted(unknown))}")
    staging = load_staging(spark, upload_dir, output, opening_log)
    refresh_summaries(
        staging.events(), output, summaries, rules, strict, staging.state()
    )
    return stored_counts(spark, output, rules)


def load_staging(
    spark: SparkSession,
    upload_dir: str | None,
    output: str,
    opening_log: DataFrame | None,
) -> StagingLog:
    """Ingest any new data from the opening log and the upload directory, and return the staging log."""
    staging = StagingLog(spark, output)
    if opening_log is not None:
        staging.open_with(opening_log)
    if upload_dir:
        staging.load_folder(upload_dir)
    return staging


def stored_counts(
    spark: SparkSession, output: str, rules: Rules = Rules.CODED
) -> DataFrame:
    """Return `table_counts` for the staging log and each existing summary."""
    tables = {name: summary_table(spark, output, name, rules) for name in SUMMARIES}
    summary_dfs = {
        name: table.read() for name, table in tables.items() if table.exists()
    }
    return table_counts(staging=StagingLog(spark, output).events(), **summary_dfs)


def table_counts(**tables: DataFrame) -> DataFrame:
    """Return row and order counts, one row per table. Each table must be a summary or have an `order_id` column."""
    order_count_exprs = {
        PARTNER_SUMMARY: F.sum("total_orders"),
        REQUESTOR_SUMMARY: F.sum("total_orders_placed"),
    }
    count_dfs = [
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(
                order_count_exprs.get(name, count_distinct("order_id")), lit(0)
            ).alias("order_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def _register_refresh_result(
    table: PublishedSummary, group_count: int, quarantined_count: int, freed: DataSize
) -> RefreshResult:
    """Register the summary as a temp view, log the freed and leftover storage, and return the result."""
    df = table.read()
    superseded_folders = table.superseded()
    df.createOrReplaceTempView(table.name)
    logger.info(
        "wrote %d group(s) to %s, freed %d row(s) in %d byte(s)",
        group_count,
        table.path,
        freed.rows,
        freed.size,
    )
    if (leftover := table.volume(superseded_folders)).size:
        logger.warning(
            "earlier runs left %d row(s) in %d byte(s): %s",
            leftover.rows,
            leftover.size,
            ", ".join(superseded_folders),
        )
    return RefreshResult(df, group_count, quarantined_count, freed, leftover)
