"""Input table readers. A dataset is a directory with one `<name>.parquet` file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from lastleg import schema
from lastleg.operators.joins import fits_broadcast
from lastleg.settings import BATCH_BYTES
from lastleg.sources.declared import conform_to_schema
from lastleg.sources.files import Location
from lastleg.sources.scratch import create_scratch_folder
from lastleg.sources.splits import read_in_small_splits
from lastleg.sources.uploads import write_exports


def read_parquet(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read Parquet and conform it to the expected schema."""
    return conform_to_schema(spark.read.parquet(path), expected_schema)


def stream_parquet(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Stream Parquet files as they arrive."""
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(expected_schema)
        .option("maxBytesPerTrigger", BATCH_BYTES.get(spark))
        .parquet(path)
    )


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging log, which has one row per reported status change."""
    return _read_events(spark, f"{data_dir}/delivery_log.parquet", schema.EVENTS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events received after the log cutoff, with their load number and arrival time."""
    return _read_events(spark, f"{data_dir}/delivery_feed.parquet", schema.FEED)


def read_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the log and feed events without deduplicating."""
    return read_log(spark, data_dir).unionByName(
        read_feed(spark, data_dir).select(*schema.EVENT_COLUMNS)
    )


def restore_csv_exports(spark: SparkSession, data_dir: str) -> str:
    """Rebuild the CSV files from the landed lines in a new scratch directory and return its path."""
    export_dir = f"{create_scratch_folder(spark)}/uploads"
    write_exports(read_upload_lines(spark, data_dir), export_dir)
    return export_dir


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table of CSV exports, which has one row per line."""
    return read_parquet(spark, f"{data_dir}/upload_lines.parquet", schema.UPLOAD_LINES)


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps each PIN to its zone and city."""
    return _read_lookup_table(spark, f"{data_dir}/pin_areas.parquet", schema.PIN_AREAS)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the status catalog: each known status, its rank and whether it is final."""
    return _read_lookup_table(
        spark, f"{data_dir}/status_catalog.parquet", schema.STATUS_CATALOG
    )


def read_allowed_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the status transitions allowed by the order lifecycle."""
    return _read_lookup_table(
        spark, f"{data_dir}/allowed_moves.parquet", schema.ALLOWED_MOVES
    )


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed as a stream."""
    return stream_parquet(spark, f"{data_dir}/delivery_feed.parquet", schema.FEED)


def stream_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed CSV lines as a stream."""
    return stream_parquet(
        spark, f"{data_dir}/upload_lines.parquet", schema.UPLOAD_LINES
    )


def _read_events(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    return conform_to_schema(
        read_in_small_splits(spark, lambda session: session.read.parquet(path)),
        expected_schema,
    )


def _read_lookup_table(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read a lookup table and broadcast it if it fits, avoiding a costly log shuffle on low-cardinality join keys."""
    df = read_parquet(spark, path, expected_schema)
    return broadcast(df) if fits_broadcast(df, Location(spark, path).size()) else df
