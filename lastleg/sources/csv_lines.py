r"""Line parsing for CSV exports of the event log.

An export has one header line and CRLF line endings. Each data line holds the six event columns by position,
separated by commas. A field may be enclosed in double quotes, with embedded quotes escaped by doubling. `\N` is
null and an empty field is the empty string.

Spark's CSV reader cannot distinguish those last two and silently repairs malformed quoting. Files are therefore
read as text, which is still splittable across tasks, and parsed with built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    when,
)

from lastleg.schema import EVENT_COLUMNS, EVENTS

LINE_END = "\r\n"
NULL_MARK = r"\N"
HEADER_LINE_NO = 1

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_VALID_QUOTING_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and parse the rest using `with_parsed_columns`."""
    return with_parsed_columns(lines.filter(col("line_no") != HEADER_LINE_NO))


def with_parsed_columns(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Add the six typed event columns and a rejection `reason`, which is null for valid lines.

    The reason is the first failed check among 'quoting', 'field_count', 'pin_code' and 'event_ts'. Unless
    `keep_text` is set, only malformed lines retain their `line_text`.
    """
    terminated_line = concat("line_text", lit(","))
    is_unquoted = ~col("line_text").contains('"')
    quoted_fields = regexp_extract_all(
        terminated_line, lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    tokenized = lines.withColumn(
        "_fields", when(is_unquoted, split("line_text", ",")).otherwise(quoted_fields)
    )
    # Emit the fields through a generator (inline) so that downstream filters do not re-evaluate them.
    record = struct(
        *(
            _unquote(get("_fields", position)).alias(name)
            for position, name in enumerate(EVENT_COLUMNS)
        ),
        size("_fields").alias("_field_count"),
        (is_unquoted | terminated_line.rlike(_VALID_QUOTING_PATTERN)).alias(
            "_well_quoted"
        ),
    )
    reason = (
        when(~col("_well_quoted"), "quoting")
        .when(col("_field_count") != len(EVENT_COLUMNS), "field_count")
        .when(_is_malformed("pin_code", _INTEGER_PATTERN, "int"), "pin_code")
        .when(
            _is_malformed("event_ts", _TIMESTAMP_PATTERN, "timestamp_ntz"), "event_ts"
        )
    )
    parsed = tokenized.select(*lines.columns, inline(array(record))).select(
        *lines.columns,
        *(col(field.name).try_cast(field.dataType) for field in EVENTS),
        reason.alias("reason"),
    )
    return parsed.withColumn(
        "line_text", when(col("reason").isNotNull() | lit(keep_text), col("line_text"))
    )


def get_valid_events(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed events with their file name and line number."""
    return parsed.filter(col("reason").isNull()).select(
        "file_name", "line_no", *EVENT_COLUMNS
    )


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their raw text and rejection reason."""
    return parsed.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_null = field.isin(NULL_MARK, f'"{NULL_MARK}"')
    return when(is_null, None).when(field.startswith('"'), unescaped).otherwise(field)


def _is_malformed(col_name: str, pattern: str, data_type: str) -> Column:
    text = col(col_name)
    return text.isNotNull() & (~text.rlike(pattern) | text.try_cast(data_type).isNull())
