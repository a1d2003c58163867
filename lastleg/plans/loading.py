"""Event ingestion into the staging log.

Plans that read CSV exports take the input folder as `uploads` and default to the dataset's `upload_lines`.
"""

from pyspark.sql import DataFrame, SparkSession

from lastleg.maintenance.refresh import full_refresh
from lastleg.maintenance.rewrite import compact_log
from lastleg.maintenance.staging import (
    StagingLog,
    validate_upload_folder,
    quarantine_bad_lines,
)
from lastleg.reports.quality import duplicate_exports
from lastleg.sources.csv_lines import parse_lines
from lastleg.sources.dataset import (
    restore_csv_exports,
    read_all_events,
    read_catalog,
    read_feed,
    read_log,
    read_upload_lines,
)
from lastleg.sources.scratch import create_scratch_folder
from lastleg.sources.uploads import UploadFolder, read_exports


def csv_ingest(
    spark: SparkSession, data_dir: str, uploads: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse CSV records into typed events. Invalid lines are returned with a reason, or raise in strict mode."""
    return read_exports(spark, uploads or restore_csv_exports(spark, data_dir), strict)


def csv_load_staging(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    uploads: str | None = None,
) -> DataFrame:
    """Load the CSV exports into the staging log, rejecting any file that contains an invalid line."""
    staging = StagingLog(spark, output or create_scratch_folder(spark))
    staging.load_folder(uploads or restore_csv_exports(spark, data_dir))
    return staging.events()


def csv_reject_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    uploads: str | None = None,
) -> DataFrame:
    """Report the lines that would prevent each export from loading, with their rejection reasons."""
    parsed = (
        UploadFolder(spark, uploads).parse_all()
        if uploads
        else parse_lines(read_upload_lines(spark, data_dir))
    )
    return quarantine_bad_lines(parsed, output or create_scratch_folder(spark))


def duplicate_uploads(
    spark: SparkSession, data_dir: str, uploads: str | None = None
) -> DataFrame:
    """Find duplicate exports with different file names. Loading both copies would double their status totals."""
    lines = (
        UploadFolder(spark, uploads).parse_all(keep_text=True)
        if uploads
        else read_upload_lines(spark, data_dir)
    )
    return duplicate_exports(lines)


def upload_folder_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    uploads: str | None = None,
) -> DataFrame:
    """Return one pre-load validation result per export: invalid lines, duplicated file and events already logged."""
    uploads = uploads or restore_csv_exports(spark, data_dir)
    return validate_upload_folder(
        spark,
        uploads,
        read_log(spark, data_dir),
        output or create_scratch_folder(spark),
    )


def staging_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each feed batch to the staging log exactly once, without deduplicating events."""
    staging = StagingLog(spark, output or create_scratch_folder(spark))
    staging.open_with(read_log(spark, data_dir))
    staging.append_feed(read_feed(spark, data_dir))
    return staging.read().drop("file_name")


def full_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    uploads: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append the CSV exports to the log, rebuild both summaries and the top ten, and return the table counts."""
    output = output or create_scratch_folder(spark)
    uploads = uploads or restore_csv_exports(spark, data_dir)
    return full_refresh(
        spark, uploads, output, opening_log=read_log(spark, data_dir), strict=strict
    )


def log_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the log and feed batches into one deduplicated table, partitioned by month."""
    return compact_log(
        read_all_events(spark, data_dir),
        read_catalog(spark, data_dir),
        output or create_scratch_folder(spark),
    )
