"""Data quality checks on the staging log and its exports, to run before trusting a refresh."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    struct,
    trim,
    when,
)

from lastleg.functions.clock import month_start
from lastleg.functions.numbers import sums
from lastleg.functions.status import has_status, status_name, event_time_if_status
from lastleg.functions.text import blank_to_null, is_not_blank
from lastleg.operators.events import (
    order_events,
    requestor_events,
    with_catalog_entry,
    with_status,
)
from lastleg.operators.joins import filter_by_keys, join_lookup
from lastleg.operators.orders import ORDER_KEY
from lastleg.schema import ID_WIDTHS, Status
from lastleg.sources.csv_lines import HEADER_LINE_NO
from lastleg.sources.scratch import materialize


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, null, blank and exact distinct counts, min, max and max length."""
    return reduce(
        DataFrame.unionByName,
        [_profile_column(df, name, data_type) for name, data_type in df.dtypes],
    )


def _profile_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    is_string = data_type == "string"

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("_rows"))), lit(0))

    value_counts = df.groupBy(name).agg(count("*").alias("_rows"))
    return value_counts.agg(
        lit(name).alias("column_name"),
        lit(data_type).alias("data_type"),
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(col(name).isNull()).alias("null_count"),
        count_rows_where(trim(name) == "" if is_string else lit(False)).alias(
            "blank_count"
        ),
        count(name).alias("distinct_count"),
        F.min(name).cast("string").alias("min_value"),
        F.max(name).cast("string").alias("max_value"),
        (F.max(length(name)) if is_string else lit(None).cast("int")).alias(
            "max_length"
        ),
    )


def filled_ids(events: DataFrame) -> DataFrame:
    """Count events for each combination of non-blank id columns."""
    presence_flags = [is_not_blank(name).alias(f"has_{name}") for name in ID_WIDTHS]
    return events.groupBy(*presence_flags).agg(count("*").alias("event_rows"))


def undated_requestor_orders(events: DataFrame) -> DataFrame:
    """Find requestors with an order that has no timestamps, and therefore no month for the requestor summary key."""
    orders = (
        requestor_events(events)
        .groupBy(*ORDER_KEY)
        .agg(count("*").alias("rows"), (count("event_ts") == 0).alias("is_undated"))
    )
    return (
        orders.groupBy("requestor_id")
        .agg(
            count_if("is_undated").alias("undated_orders"),
            F.sum(when(col("is_undated"), col("rows"))).alias("event_rows"),
            count_if(~col("is_undated")).alias("dated_orders"),
        )
        .filter(col("undated_orders") > 0)
    )


def overlong_ids(events: DataFrame, widths: dict[str, int] = ID_WIDTHS) -> DataFrame:
    """Find ids with more characters than their column's declared width, with a row count for each."""
    id_structs = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("id_value"),
            length(name).alias("id_length"),
            lit(width).alias("allowed_length"),
        )
        for name, width in widths.items()
    ]
    candidates = events.filter(
        reduce(or_, (octet_length(name) > width for name, width in widths.items()))
    )
    overlong = candidates.select(inline(array(*id_structs))).filter(
        col("id_length") > col("allowed_length")
    )
    return overlong.groupBy(*overlong.columns).agg(count("*").alias("event_rows"))


def id_variants(events: DataFrame) -> DataFrame:
    """Find ids that differ from a more frequent id only in case or in leading or trailing spaces.

    Ids are compared exactly, so each variant gets its own rows in the summaries.
    """
    id_counts = materialize(
        events.unpivot([], list(ID_WIDTHS), "column_name", "id_value")
        .filter(is_not_blank("id_value"))
        .groupBy("column_name", "id_value")
        .agg(count("*").alias("event_rows"))
    ).withColumn("folded", lower(trim("id_value")))
    canonical = (
        id_counts.groupBy("column_name", "folded")
        .agg(
            count("*").alias("spellings"),
            min_by("id_value", struct(-col("event_rows"), "id_value")).alias(
                "usual_value"
            ),
            F.max("event_rows").alias("usual_rows"),
        )
        .filter(col("spellings") > 1)
    )
    variants = join_lookup(id_counts, canonical, ["column_name", "folded"]).filter(
        col("id_value") != col("usual_value")
    )
    return variants.drop("folded", "spellings")


def repeated_statuses(events: DataFrame, min_rows: int = 10) -> DataFrame:
    """Find known statuses that a partner reported at least `min_rows` times for one order, e.g. from a stuck app.

    Nearly every group has a single event, so pre-filter to (order, partner) pairs with enough events to qualify.
    """
    pair_counts = order_events(events).groupBy("order_id", "partner_id").count()
    return (
        with_status(
            filter_by_keys(
                events, pair_counts.filter(col("count") >= min_rows).drop("count")
            )
        )
        .filter(col("status").isNotNull())
        .groupBy("order_id", "partner_id", status_name("status").alias("status_name"))
        .agg(
            count("*").alias("event_rows"),
            F.min("event_ts").alias("first_event_at"),
            F.max("event_ts").alias("last_event_at"),
        )
        .filter(col("event_rows") >= min_rows)
    )


def duplicate_exports(lines: DataFrame) -> DataFrame:
    """Find exports with the same records as an export whose file name sorts earlier, ignoring record order.

    Each export is fingerprinted by its record count and two sums of record hashes, which allows partial aggregation.
    """
    fingerprint = ["records", "first_sum", "second_sum"]
    hashes = {
        name: f"cast(xxhash64('{name}', line_text) AS decimal(20, 0))"
        for name in fingerprint[1:]
    }
    records = lines.filter(col("line_no") != HEADER_LINE_NO)
    exports = materialize(
        records.groupBy("file_name").agg(*sums(records="1", **hashes))
    )
    originals = exports.groupBy(*fingerprint).agg(F.min("file_name").alias("same_as"))
    duplicates = join_lookup(exports, originals, fingerprint).filter(
        col("file_name") != col("same_as")
    )
    return duplicates.select("file_name", "same_as", "records")


def status_spellings(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each raw status value with its matching catalog status, if any, and its row and order counts."""
    status_counts = events.groupBy("order_status").agg(
        count("*").alias("event_rows"), count_distinct("order_id").alias("order_count")
    )
    return with_catalog_entry(status_counts, catalog).select(
        "order_status", "status_name", "event_rows", "order_count"
    )


def order_integrity(events: DataFrame) -> DataFrame:
    """Find orders whose events are inconsistent or lack data the summaries require, with one flag per check."""

    def has_multiple_values(column: Column) -> Column:
        return F.min(column) != F.max(column)

    def has_any_status(*statuses: Status) -> Column:
        return bool_or(has_status(*statuses))

    anchor_ts = F.min(event_time_if_status(Status.PendingAssignment))
    flags = {
        "no_anchor": anchor_ts.isNull(),
        "before_anchor": F.min("event_ts") < anchor_ts,
        "has_undated": count("event_ts") < count("*"),
        "many_requestors": has_multiple_values(col("requestor_id")),
        "many_pins": has_multiple_values(col("pin_code")),
        "many_deliverers": has_multiple_values(col("deliverer")),
        "crosses_month": month_start(F.min("event_ts"))
        != month_start(F.max("event_ts")),
        "mixed_outcome": has_any_status(Status.Delivered)
        & has_any_status(Status.Cancelled, Status.Returned),
    }
    id_columns = {
        "requestor_id": blank_to_null("requestor_id"),
        "deliverer": when(has_status(Status.Delivered), blank_to_null("partner_id")),
    }
    return (
        with_status(order_events(events))
        .withColumns(id_columns)
        .groupBy("order_id")
        .agg(*(coalesce(flag, lit(False)).alias(name) for name, flag in flags.items()))
        .filter(reduce(or_, map(col, flags)))
    )
