"""Canonicalize id spellings to match a case- and accent-insensitive collation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from lastleg.functions.text import fold_any_script, is_not_blank
from lastleg.maintenance.refresh import (
    refresh_delivery_statistics,
    refresh_requestor_statistics,
    run_concurrently,
)
from lastleg.maintenance.warehouse import both_summaries
from lastleg.operators.joins import fits_broadcast, join_lookup
from lastleg.schema import ID_WIDTHS
from lastleg.sources.scratch import materialize, materialize_with_size, scratch_scope
from lastleg.sources.splits import read_in_small_splits, small_shuffle_reads
from lastleg.sources.table import overwrite_table


def refresh_with_merged_ids(events: DataFrame, output_dir: str) -> DataFrame:
    """Rebuild both summaries using each id's most frequent spelling, and write the corrections to `id_spellings`.

    Spellings that differ only in case or accents are treated as one id. Ties go to the smallest by code point.
    """
    spark = events.sparkSession
    with small_shuffle_reads(events), scratch_scope():
        corrections_df = overwrite_table(
            find_id_corrections(events), f"{output_dir}/id_spellings"
        )
        for id_col in ID_WIDTHS:
            lookup_df = corrections_df.filter(col("column_name") == id_col).select(
                col("spelling").alias(id_col), "kept"
            )
            events = (
                join_lookup(events, lookup_df, [id_col])
                .withColumn(id_col, coalesce("kept", id_col))
                .drop("kept")
            )
        if not fits_broadcast(*materialize_with_size(corrections_df)):
            # Without a broadcast the joins shuffle the events, so materialize to avoid repeating that for each summary.
            events = read_in_small_splits(spark, partial(materialize, events))
        jobs = [
            partial(refresh_delivery_statistics, events, output_dir),
            partial(
                refresh_requestor_statistics,
                events,
                output_dir,
                same_id=fold_any_script("requestor_id"),
            ),
        ]
        partners, requestors = run_concurrently(events, jobs)
    return both_summaries(partners.rows, requestors.rows)


def find_id_corrections(events: DataFrame) -> DataFrame:
    """Map each non-canonical `spelling` in an id column (`column_name`) to its canonical spelling (`kept`)."""
    spellings_df = materialize(
        events.unpivot([], list(ID_WIDTHS), "column_name", "spelling")
        .filter(is_not_blank("spelling"))
        .groupBy("column_name", "spelling")
        .count()
        .withColumn("folded", fold_any_script("spelling"))
    )
    most_frequent = min_by("spelling", struct(-col("count"), "spelling")).alias("kept")
    canonical_df = spellings_df.groupBy("column_name", "folded").agg(
        most_frequent, count("*").alias("spellings")
    )
    joined_df = join_lookup(
        spellings_df,
        canonical_df.filter(col("spellings") > 1),
        ["column_name", "folded"],
    )
    return joined_df.filter(col("spelling") != col("kept")).select(
        "column_name", "spelling", "kept"
    )
