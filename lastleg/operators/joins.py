"""Null-safe and skew-safe joins, with broadcast hints based on measured size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from lastleg.operators.bloom import apply_bloom_filter
from lastleg.operators.hot_keys import HotKeys
from lastleg.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from lastleg.sources.scratch import materialize, materialize_with_size

_BYTES_PER_VALUE = 32
# Skip the size scan for files that would fit even after expanding by this factor in memory.
_MAX_EXPANSION_FACTOR = 64
# Number of pair comparisons that cost a task about as much as sorting one row.
_PAIRS_PER_ROW = 10


def fits_broadcast(df: DataFrame, stored_bytes: int) -> bool:
    """Return whether a materialised DataFrame of primitive columns is small enough in memory to broadcast."""
    max_bytes = BROADCAST_BYTES.get(df.sparkSession)
    if stored_bytes > max_bytes or stored_bytes * _MAX_EXPANSION_FACTOR <= max_bytes:
        return stored_bytes <= max_bytes
    text = concat_ws(
        "", *(name for name, data_type in df.dtypes if data_type == "string")
    )
    estimated_bytes = df.agg(
        F.sum(octet_length(text) + _BYTES_PER_VALUE * len(df.columns))
    ).first()[0]
    return (estimated_bytes or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a join input of primitive columns and add a broadcast hint if its measured size allows it.

    Adaptive query execution (AQE) would make the same choice, but only after shuffling the large side.
    """
    df, is_small = _materialise_and_check_size(df)
    return broadcast(df) if is_small else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared columns using null-safe equality. Each join key appears once in the output."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a null-safe left or anti join against a lookup table with one or very few rows per key.

    A small table is broadcast. For a large one, only the hot-key entries are broadcast, which avoids shuffling
    the skewed rows. The join keys must have the same types on both sides.
    """
    lookup, is_small = _materialise_and_check_size(lookup)
    if is_small:
        return join_null_safe(df, broadcast(lookup), keys, how)
    return _join_skewed(df, lookup, keys, how)


def join_salted(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys on the right and replicating matching rows on the left.

    AQE would not split such a key, because its inputs can be small even when its join output is very large.
    """
    rows_per_salt = math.isqrt(_PAIRS_PER_ROW * HOT_KEY_ROWS.get(right.sparkSession))
    salt_counts = right.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).alias("_tiles")
    )
    skewed_keys = broadcast_if_small(salt_counts.filter("_tiles > 1"))
    num_salts = coalesce("_tiles", lit(1))
    all_salts = explode(sequence(lit(0), num_salts - 1))
    row_salt = pmod(xxhash64(*right.columns), num_salts)
    left, right = (
        side.join(skewed_keys, list(keys), "left")
        .withColumn("_tile", salt)
        .drop("_tiles")
        for side, salt in ((left, all_salts), (right, row_salt))
    )
    return left.join(right, [*keys, "_tile"]).drop("_tile")


def filter_by_keys(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Run a null-safe semi join on all columns of `wanted`, which must have the same types on both sides."""
    return KeySet(wanted).among(df)


def prefilter_by_keys(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Approximate `filter_by_keys`: the result may also include all the rows of a few false-positive keys.

    As long as a Bloom filter can be broadcast, `df` is neither materialised nor shuffled.
    """
    key_hash = xxhash64(*wanted.columns).alias("_wanted")
    hashes = materialize(wanted.select(key_hash).distinct())
    hashed_df = df.select("*", key_hash)
    candidates = apply_bloom_filter(
        hashed_df, hashes, BROADCAST_BYTES.get(df.sparkSession)
    )
    return (
        filter_by_keys(hashed_df, hashes) if candidates is None else candidates
    ).drop("_wanted")


class KeySet:
    """Distinct `keys`, materialised and size-checked so callers can inspect them before choosing what to filter."""

    def __init__(self, wanted: DataFrame):
        self.keys, self._is_small = _materialise_and_check_size(wanted.distinct())

    def among(self, df: DataFrame) -> DataFrame:
        """Semi join to the keys. If they are too large to broadcast, a Bloom filter reduces the rows to shuffle."""
        key_cols = self.keys.columns
        if self._is_small:
            return join_null_safe(df, broadcast(self.keys), key_cols, "left_semi")
        candidates = apply_bloom_filter(
            df, self.keys, BROADCAST_BYTES.get(df.sparkSession)
        )
        return _join_skewed(
            df if candidates is None else materialize(candidates),
            self.keys,
            key_cols,
            "left_semi",
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Anti join to the keys, returning the rows that match none of them."""
        if self._is_small:
            return join_null_safe(
                df, broadcast(self.keys), self.keys.columns, "left_anti"
            )
        return _join_skewed(df, self.keys, self.keys.columns, "left_anti")


def _materialise_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    df, stored_bytes = materialize_with_size(df)
    return df, fits_broadcast(df, stored_bytes)


def _join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*keys)
    df = df.withColumn("_digest", key_hash)
    hot_keys = HotKeys.find(df, "_digest")
    hot_lookup = hot_keys.among(lookup.withColumn("_digest", key_hash)).drop("_digest")
    return hot_keys.route(
        df,
        ordinary=lambda subset: join_null_safe(subset, lookup, keys, how),
        hot=lambda subset: join_null_safe(
            subset, broadcast_if_small(hot_lookup), keys, how
        ),
    ).drop("_digest")
