"""Primary key validation: uniqueness and not-null checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, xxhash64

from lastleg.operators.joins import filter_by_keys


class KeyViolation(ValueError):
    """Raised when a key is null or duplicated."""


def has_null(key_cols: Sequence[str]) -> Column:
    """Return a predicate that is true if any key column is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in key_cols))


def key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated. `distinct_rows` separates exact duplicates from conflicts.

    A first pass counts only key hashes, so full rows are compared only for candidate violations.
    """
    hashed_df = df.withColumn("_key_hash", xxhash64(*key_cols))
    flags = hashed_df.groupBy("_key_hash").agg(
        ((count("*") > 1) | bool_or(has_null(key_cols))).alias("is_suspect")
    )
    candidates = filter_by_keys(
        hashed_df, flags.filter("is_suspect").select("_key_hash")
    )
    return (
        candidates.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*key_cols)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .withColumn("has_null", has_null(key_cols))
        .filter(col("has_null") | (col("row_count") > 1))
    )


def validate_key(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise `KeyViolation` with up to three examples if any key contains a null or is duplicated."""
    counts = df.groupBy(*key_cols).count()
    examples = (
        counts.filter(has_null(key_cols) | (col("count") > 1))
        .orderBy(*key_cols)
        .take(3)
    )
    if examples:
        raise KeyViolation(
            f"null or repeated keys, such as {[row.asDict() for row in examples]}"
        )
