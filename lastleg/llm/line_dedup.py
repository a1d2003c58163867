"""Exact and near-duplicate line removal, using only built-in Spark functions.

A partial aggregate collapses exact duplicates, then `edit_join` finds near duplicates among the distinct lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lastleg.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    deduplicate_by_key,
    key_columns,
    unpack_row,
)
from lastleg.llm.edit_join import find_near_duplicates
from lastleg.llm.steps import let, checkpoint, run_and_checkpoint
from lastleg.operators.joins import broadcast_if_small


def dedup_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    drop_emptied: bool = False,
    count_as: str | None = "removed_lines",
    crowd: int = 16,
) -> DataFrame:
    """Remove duplicate lines across documents, optionally adding the number removed as column `count_as`.

    Lines are split on line feeds and ordered by `doc_id` (nulls last), then by position in the text. A line is removed
    if any earlier line, kept or not, equals it, or if both have at least `min_chars` code points and a Levenshtein
    distance of at most `max_edits`. Blank lines and null texts are preserved. A document that loses all its words is
    kept unless `drop_emptied` is set. Rows with the same id and text collapse to the one `deduplicate_by_key` picks.
    Other columns are preserved regardless of name, and empty input gives empty output. Each text is loaded in full,
    which takes a few times its size in memory.

    `crowd` controls how far segments shared by many lines are split before candidate pairs are generated. It never
    changes the result.
    """
    if min_chars <= max_edits:
        raise ValueError("min_chars must exceed max_edits, or segments would be empty")

    def find_lines_to_keep() -> DataFrame:
        lines = checkpoint(_first_occurrences(documents))
        near_duplicates = find_near_duplicates(
            lines.filter(col("length") >= min_chars), max_edits, crowd
        )
        unique_lines = lines.join(
            broadcast_if_small(near_duplicates), "line_id", "left_anti"
        ).select("place.*")
        return unique_lines.groupBy(*DOCUMENT_KEY).agg(
            collect_list("number").alias("kept")
        )

    df = deduplicate_by_key(documents).join(
        run_and_checkpoint(documents.sparkSession, find_lines_to_keep),
        DOCUMENT_KEY,
        "left",
    )
    if drop_emptied:
        df = df.filter(
            col("kept").isNotNull()
            | ~col("row.text").rlike(WORD_PATTERN).eqNullSafe(True)
        )
    df = df.select(
        "row", let(_split_lines(col("row.text")), _rebuild_text).alias("new")
    )
    return unpack_row(
        df, text=col("new.text"), **({count_as: col("new.removed")} if count_as else {})
    )


def _split_lines(text: Column) -> Column:
    return split(text.cast("string"), "\n")


def _first_occurrences(documents: DataFrame) -> DataFrame:
    """Return each distinct non-blank `line` with its `length`, its first occurrence (`place`) and a `line_id`."""
    keyed = documents.select(*key_columns(), "text")
    lines = keyed.select(
        *DOCUMENT_KEY, posexplode(_split_lines(col("text"))).alias("number", "line")
    )
    grouped_lines = lines.filter(col("line").rlike(WORD_PATTERN)).groupBy(
        xxhash64("line").alias("hash"), "line"
    )
    return grouped_lines.agg(
        F.min(struct(*DOCUMENT_KEY, "number")).alias("place")
    ).select(
        monotonically_increasing_id().alias("line_id"),
        length("line").alias("length"),
        "line",
        "place",
    )


def _rebuild_text(lines: Column) -> Column:
    """Return a struct of the `text` rebuilt from blank lines and those listed in `kept`, and the `removed` count."""
    blank_indices = array_compact(
        transform(lines, lambda line, i: when(~line.rlike(WORD_PATTERN), i))
    )

    def join_lines(indices: Column) -> Column:
        text = array_join(transform(indices, lambda i: lines[i]), "\n")
        return struct(
            text.alias("text"),
            coalesce(size(lines) - size(indices), lit(0)).alias("removed"),
        )

    return let(sort_array(concat(coalesce("kept", array()), blank_indices)), join_lines)
