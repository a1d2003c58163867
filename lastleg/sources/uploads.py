"""Read and write folders of CSV exports."""

from collections.abc import Iterator
from functools import reduce
from itertools import batched
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    substr,
    substring_index,
    url_decode,
    when,
)

from lastleg.operators.joins import broadcast_if_small
from lastleg.schema import EVENT_COLUMNS, UPLOAD_LINES
from lastleg.sources.csv_lines import (
    HEADER_LINE_NO,
    LINE_END,
    bad_lines,
    with_parsed_columns,
)
from lastleg.sources.files import Location, list_input_files
from lastleg.sources.scratch import materialize
from lastleg.sources.table import create_empty_df

_DIGEST = "export"
_NAME_MANIFEST_PATH = "_names/list"
_GLOB_CHARACTERS = "\\*?[]{}"
_SCHEME_AND_HOST = r"\A[^:/]+:(//[^/]*)?"


class MalformedExport(ValueError):
    """Raised when an export contains a line that cannot be loaded."""


def read_exports(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read all records in a folder of exports, each with its `file_name` and `line_no`.

    A malformed line raises `MalformedExport` if `strict` is set. Otherwise it is returned with its `reason` and
    `line_text`, and with null event columns.
    """
    parsed = UploadFolder(spark, path).parse_all()
    if strict and (bad_line := bad_lines(parsed).first()):
        raise MalformedExport(
            f"line {bad_line.line_no} of {bad_line.file_name} has a bad {bad_line.reason}"
        )
    event_columns = (
        when(col("reason").isNull(), col(name)).alias(name) for name in EVENT_COLUMNS
    )
    return parsed.select("file_name", "line_no", *event_columns, "reason", "line_text")


def write_exports(lines: DataFrame, path: str) -> None:
    """Write a DataFrame of lines to a new folder of exports. Large exports are written in parallel as part files.

    An export's name may be too long or invalid for the file system, so its subfolder is named by a hash of the name.
    """
    digest = concat(lit("h"), sha2("file_name", 256)).alias(_DIGEST)
    sorted_lines = lines.select(digest, "line_no", "line_text").repartitionByRange(
        _DIGEST, "line_no"
    )
    sorted_lines = sorted_lines.sortWithinPartitions(_DIGEST, "line_no").drop("line_no")
    sorted_lines.write.partitionBy(_DIGEST).text(path, lineSep=LINE_END)
    lines.select("file_name").distinct().select(digest, "file_name").write.parquet(
        f"{path}/{_NAME_MANIFEST_PATH}"
    )


class UploadFolder:
    """A snapshot of the exports in a folder. Each export is a single file or a subfolder of part files in name order.

    An export is named after its file or subfolder, unless the folder has a name manifest from `write_exports`.
    Names stay in DataFrames and are matched by joins. Exports whose `file_name` is in `skip` are never opened: the
    remaining files are then read by path, at most `files_per_scan` at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        skip: DataFrame | None = None,
        files_per_scan: int = 10_000,
    ):
        self._spark = spark
        self._files_per_scan = files_per_scan
        uri = Location(spark, path).uri()
        all_lines = spark.read.text(
            _escape_glob(uri), lineSep=LINE_END, recursiveFileLookup=True
        )
        files = _with_export_names(list_input_files(all_lines), path)
        self._whole = all_lines if skip is None else None
        self._files = materialize(
            files if skip is None else files.join(skip, "file_name", "left_anti")
        )

    def is_empty(self) -> bool:
        return self._files.isEmpty()

    def names(self) -> DataFrame:
        """Return the `file_name` of every export, including zero-byte ones."""
        return self._files.select("file_name").distinct()

    def parse_all(self, keep_text: bool = False) -> DataFrame:
        """Parse the exports like `parse_lines`, adding `file_name` and `line_no` to each line.

        Each task numbers the lines of its own block, so only per-block line counts need to be combined across tasks.
        """
        scans = [
            materialize(with_parsed_columns(_with_block_ids(lines), keep_text))
            for lines in self._scans()
        ]
        if not scans:
            return with_parsed_columns(create_empty_df(self._spark, UPLOAD_LINES))
        parsed = reduce(DataFrame.union, scans)
        # A file with other line endings reads as one long header. Keep it as a bad line so the file doesn't look empty.
        is_record = (col("line_no") != HEADER_LINE_NO) | col("line_text").contains("\n")
        return (
            parsed.join(broadcast_if_small(self._blocks(parsed)), ["uri", "block"])
            .withColumn("line_no", col("row_id") + col("shift"))
            .filter(is_record)
            .select("file_name", "line_no", "line_text", *EVENT_COLUMNS, "reason")
        )

    def _scans(self) -> Iterator[DataFrame]:
        if self._whole is not None:
            yield self._whole
            return
        for file_batch in batched(
            self._files.select("uri").toLocalIterator(), self._files_per_scan
        ):
            yield self._spark.read.text(
                [_escape_glob(file.uri) for file in file_batch], lineSep=LINE_END
            )

    def _blocks(self, lines: DataFrame) -> DataFrame:
        """Return each block's export name and the offset (`shift`) that converts its row IDs to line numbers."""
        unlisted_file_error = raise_error(
            concat(lit("read a file that was not listed: "), "uri")
        )
        window = Window.partitionBy("file_name").orderBy("path", "block")
        return (
            lines.groupBy("uri", "block")
            .agg(count("*").alias("lines"), F.max("row_id").alias("last_id"))
            .withColumn("path", _uri_to_path())
            .join(self._files.select("path", "file_name"), "path", "left")
            .withColumn("file_name", coalesce("file_name", unlisted_file_error))
            .select(
                "uri",
                "block",
                "file_name",
                (F.sum("lines").over(window) - col("last_id")).alias("shift"),
            )
        )


def _with_export_names(files: DataFrame, folder: str) -> DataFrame:
    """Add the `path` and the export's `file_name` to each file `uri` under `folder`."""
    spark = files.sparkSession
    prefix = urlsplit(Location(spark, folder).uri()).path.rstrip("/") + "/"
    encoded_name = substring_index(substr(_uri_to_path(), lit(len(prefix) + 1)), "/", 1)
    # Escape literal plus signs, which `url_decode` would otherwise turn into spaces.
    decoded_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    files = files.select(
        "uri", _uri_to_path().alias("path"), decoded_name.alias("entry")
    )
    manifest = Location(spark, f"{folder}/{_NAME_MANIFEST_PATH}")
    if not manifest.exists():
        return files.withColumnRenamed("entry", "file_name")
    manifest_df = spark.read.schema(f"{_DIGEST} string, file_name string").parquet(
        _escape_glob(manifest.uri())
    )
    joined_df = files.join(
        manifest_df.selectExpr(f"'{_DIGEST}=' || {_DIGEST} AS entry", "file_name"),
        "entry",
        "left",
    )
    return joined_df.selectExpr(
        "uri", "path", "coalesce(file_name, entry) AS file_name"
    )


def _with_block_ids(lines: DataFrame) -> DataFrame:
    """Tag each line with its file URI, its block offset, and a `row_id` that is consecutive within the block."""
    return lines.select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row_id"),
        col("value").alias("line_text"),
    )


def _uri_to_path() -> Column:
    """Strip the scheme and host from `uri` for comparison, since Spark formats the scheme inconsistently."""
    return regexp_replace("uri", _SCHEME_AND_HOST, "")


def _escape_glob(uri: str) -> str:
    """Decode the URI and escape its glob characters so that Spark reads it as a literal path."""
    return "".join(
        f"\\{char}" if char in _GLOB_CHARACTERS else char for char in unquote(uri)
    )
