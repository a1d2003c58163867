"""Parse and normalize order statuses, whose case and accents vary between sources."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    find_in_set,
    lit,
    nullifzero,
    when,
)

from lastleg.functions.text import fold_case_and_accents
from lastleg.schema import Status

# Matches text no longer than the longest status name, ignoring combining marks. Fails fast on long free text.
_STATUS_LENGTH_PATTERN = rf"\A(?:\p{{M}}*+\P{{M}}){{1,{max(len(status.name) for status in Status)}}}+\p{{M}}*+\z"


def _map_values(col_name: str, mapping: dict) -> Column:
    cases = " ".join(f"WHEN {key!r} THEN {value!r}" for key, value in mapping.items())
    return expr(f"CASE {col_name} {cases} END")


def status_code(col_name: str) -> Column:
    """Parse a text column to its `Status` value, or null if unknown. Exact matches skip the cost of normalization."""
    normalized = when(
        col(col_name).rlike(_STATUS_LENGTH_PATTERN), fold_case_and_accents(col_name)
    )
    position = find_in_set(
        normalized, lit(",".join(status.name.lower() for status in Status))
    )
    return coalesce(
        _map_values(col_name, {status.name: status.value for status in Status}),
        nullifzero(position),
    )


def status_name(col_name: str) -> Column:
    """Map a column of `Status` values to their canonical names."""
    return _map_values(col_name, {status.value: status.name for status in Status})


def status_key(col_name: str) -> Column:
    """Return a case- and accent-insensitive join key for any status, including unknown ones."""
    exact_match = _map_values(
        col_name, {status.name: status.name.lower() for status in Status}
    )
    return coalesce(exact_match, fold_case_and_accents(col_name))


def has_status(*statuses: Status) -> Column:
    """Check whether the `status` column added by `with_status` is one of `statuses`."""
    return expr(f"status IN ({', '.join(str(status.value) for status in statuses)})")


def event_time_if_status(*statuses: Status) -> Column:
    """Return `event_ts` if the event's status is one of `statuses`, otherwise null."""
    return when(has_status(*statuses), col("event_ts"))
