"""Export the summaries as CSV files for a database with fixed column widths and 32-bit PINs.

Files are UTF-8 with one header line and CRLF line endings. Null is an unquoted `\\N`. Strings are always double-quoted,
with quotes and backslashes doubled and line breaks escaped as `\\r` and `\\n`, so each row is exactly one line.
"""

import logging
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, expr, lit, replace

from lastleg.maintenance.refresh import SUMMARIES, summary_table
from lastleg.schema import ID_WIDTHS
from lastleg.sources.csv_lines import LINE_END, NULL_MARK
from lastleg.sources.published import PublishedFolder
from lastleg.sources.table import Table

logger = logging.getLogger(__name__)

LINES_PER_FILE = 2_000_000

_COLUMN_WIDTHS = {**ID_WIDTHS, "most_frequent_partner_id": 255}
_PIN_COLUMNS = ("pin_code", "most_used_pin")


class ExportedSummary(PublishedFolder):
    """A summary exported to a folder of CSV files, read and written as `line_text`. Null lines are dropped."""

    ending = "csv"

    def __init__(self, spark: SparkSession, export: str, name: str, columns: list[str]):
        super().__init__(spark, export, f"{name}_csv", f"{export}/csv/{name}")
        self._header = ",".join(columns)

    def write(self, df: DataFrame, folder: str) -> None:
        lines = df.select("line_text").dropna()
        num_files = max(1, math.ceil(lines.count() / LINES_PER_FILE))
        headers = self.spark.range(num_files).select(
            lit(self._header), "id", lit(False)
        )
        bucketed_df = lines.selectExpr(
            "line_text",
            f"pmod(xxhash64(line_text), {num_files}) AS file",
            "true AS is_record",
        )
        sorted_df = (
            bucketed_df.union(headers)
            .repartitionById(num_files, expr("int(file)"))
            .sortWithinPartitions("is_record")
        )
        sorted_df.select("line_text").write.option("maxRecordsPerFile", 0).text(
            folder, "none", LINE_END
        )

    def scan(self, paths: list[str]) -> DataFrame:
        lines = self.spark.read.text(paths, lineSep=LINE_END, recursiveFileLookup=True)
        return lines.filter(col("value") != self._header).toDF("line_text")


def get_exported_summary(
    spark: SparkSession, export: str, name: str
) -> ExportedSummary:
    return ExportedSummary(
        spark, export, name, summary_table(spark, export, name).schema.names
    )


def export_summaries(spark: SparkSession, output: str, export: str) -> DataFrame:
    """Export both published summaries to `csv/<name>` and return each row's CSV line with an `exported` flag.

    Values are never truncated: rows that exceed the database's limits go to the `export_quarantine` table with a
    reason. A new export replaces the previous one only if exported plus quarantined rows equal the summary's row count.
    """
    summaries = {name: summary_table(spark, output, name) for name in SUMMARIES}
    if missing_paths := [
        table.path for table in summaries.values() if not table.exists()
    ]:
        raise FileNotFoundError(
            f"no summary has been published at {', '.join(missing_paths)}"
        )
    validated_lines = {
        name: _build_validated_lines(table.read(), name)
        for name, table in summaries.items()
    }
    quarantine = Table(spark, f"{export}/export_quarantine")
    quarantine.replace(
        reduce(DataFrame.union, validated_lines.values()).filter("reason IS NOT NULL")
    )
    quarantine.discard_superseded()

    results = [
        quarantine.read().selectExpr("table_name", "line_text", "false AS exported")
    ]
    for name, lines in validated_lines.items():
        target = get_exported_summary(spark, export, name)
        source_count = summaries[name].read().count()
        quarantined_count = quarantine.read().filter(col("table_name") == name).count()
        with target.replacing(lines.filter("reason IS NULL")) as draft:
            if (
                written_count := draft.rows().count()
            ) + quarantined_count != source_count:
                raise RuntimeError(
                    f"the export of {name} accounts for {written_count + quarantined_count} of {source_count} rows"
                )
        logger.info(
            "exported %d row(s) to %s and set %d aside",
            written_count,
            target.path,
            quarantined_count,
        )
        results.append(target.read().selectExpr(f"'{name}'", "line_text", "true"))
    return reduce(DataFrame.union, results)


def _escape_text(text: Column | str) -> Column:
    """Escape backslashes and line breaks."""
    for char, escaped in (("\\", "\\\\"), ("\r", "\\r"), ("\n", "\\n")):
        text = replace(text, lit(char), lit(escaped))
    return text


def _build_validated_lines(df: DataFrame, name: str) -> DataFrame:
    """Serialise each row to `line_text`, with a quarantine `reason` for the first column that exceeds its limit."""

    def format_field(column: str, data_type: str) -> Column:
        text = col(column).cast("string")
        if data_type == "string":
            text = concat(
                lit('"'), replace(_escape_text(text), lit('"'), lit('""')), lit('"')
            )
        return coalesce(text, lit(NULL_MARK))

    overflow_exprs = {
        column: f"length({column}) > {width}"
        for column, width in _COLUMN_WIDTHS.items()
    }
    overflow_exprs |= {
        column: f"{column} NOT BETWEEN {-(2**31)} AND {2**31 - 1}"
        for column in _PIN_COLUMNS
    }
    when_clauses = " ".join(
        f"WHEN {overflow_exprs[column]} THEN '{column} does not fit'"
        for column in df.columns
        if column in overflow_exprs
    )
    line = concat_ws(",", *(format_field(*field) for field in df.dtypes))
    return df.select(lit(name), line, expr(f"CASE {when_clauses} END")).toDF(
        "table_name", "line_text", "reason"
    )
