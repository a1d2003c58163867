"""Full refreshes of the two monthly summaries, and the reports derived from them."""

from pyspark.sql import DataFrame, SparkSession

from lastleg.maintenance import refresh
from lastleg.operators import partner_summary, requestor_summary
from lastleg.schema import Rules
from lastleg.sources.dataset import read_all_events, read_log
from lastleg.sources.scratch import materialize, create_scratch_folder
from lastleg.sources.splits import small_shuffle_reads, with_enough_partitions


def delivery_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the summary per PIN, partner and month under the coded rules, which inflate its status totals."""
    return refresh.refresh_delivery_statistics(
        read_log(spark, data_dir), output or create_scratch_folder(spark)
    ).rows


def delivery_statistics_documented(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the partner summary with accurate status counts, dating each order by its first pending event."""
    output = output or create_scratch_folder(spark)
    return refresh.refresh_delivery_statistics(
        read_log(spark, data_dir), output, Rules.DOCUMENTED
    ).rows


def requestor_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Rebuild the summary per requestor and month under the coded rules."""
    output = output or create_scratch_folder(spark)
    return refresh.refresh_requestor_statistics(
        read_log(spark, data_dir), output, Rules.CODED, strict
    ).rows


def requestor_statistics_documented(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Rebuild the requestor summary with non-negative delivery times, dating each order by its first pending event."""
    output = output or create_scratch_folder(spark)
    return refresh.refresh_requestor_statistics(
        read_log(spark, data_dir), output, Rules.DOCUMENTED, strict
    ).rows


def requestor_statistics_republished(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the requestor summary from the log, then refresh it with the feed, leaving no stale or duplicate rows."""
    output = output or create_scratch_folder(spark)
    refresh.refresh_requestor_statistics(read_log(spark, data_dir), output)
    return refresh.refresh_requestor_statistics(
        read_all_events(spark, data_dir), output
    ).rows


def delivery_statistics_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partner summary without publishing it. Fails if a value overflows its declared type."""
    return partner_summary.delivery_statistics(read_log(spark, data_dir))


def requestor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting columns for each requestor and month."""
    events = read_log(spark, data_dir)
    with small_shuffle_reads(events):
        return materialize(
            requestor_summary.requestor_report(
                requestor_summary.requestor_statistics(events)
            )
        )


def top_requestors(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top requestor-months by order count, in descending order."""
    statistics = with_enough_partitions(
        read_log(spark, data_dir), requestor_summary.requestor_statistics
    )
    return requestor_summary.top_requestors(statistics, count)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and orders in the log, and those that a refresh would write to each summary."""

    def compute_counts(events: DataFrame) -> DataFrame:
        return refresh.table_counts(
            staging=events,
            delivery_statistics=partner_summary.delivery_statistics(events),
            requestor_statistics=requestor_summary.requestor_statistics(events),
        )

    return with_enough_partitions(read_log(spark, data_dir), compute_counts)
