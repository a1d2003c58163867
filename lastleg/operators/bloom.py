"""A Bloom filter stored as a DataFrame, for key sets that are too large to broadcast directly.

Spark only injects a runtime Bloom filter into a join for small key sets. This one uses one to three bytes per key.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

_WORDS_PER_ROW = 16
_BYTES_PER_ROW = 200

# Each key sets three bits in one 64-bit word. The false positive rate is under 1% at the target load and
# about 15% at the maximum load, beyond which the filter is no longer worth its cost.
_TARGET_KEYS_PER_ROW = 4 * _WORDS_PER_ROW
_MAX_KEYS_PER_ROW = 16 * _WORDS_PER_ROW


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, max_bytes: int
) -> DataFrame | None:
    """Return the rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    The broadcast filter never exceeds `max_bytes`. Return None if the keys do not fit or `keys_df` is empty.
    """
    num_keys = keys_df.count()
    num_filter_rows = min(
        math.ceil(num_keys / _TARGET_KEYS_PER_ROW), max_bytes // _BYTES_PER_ROW
    )
    if not 0 < num_keys <= num_filter_rows * _MAX_KEYS_PER_ROW:
        return None

    def with_bit_positions(keyed_df: DataFrame) -> DataFrame:
        bitmask = " | ".join(
            f"shiftleft(1L, int((_hash >>> {shift}) & 63))" for shift in (0, 6, 12)
        )
        return keyed_df.withColumn("_hash", xxhash64(*keys_df.columns)).selectExpr(
            *keyed_df.columns,
            f"{bitmask} AS _bits",
            f"int((_hash >>> 18) % {_WORDS_PER_ROW}) AS _word",
            f"(_hash >>> 24) % {num_filter_rows} AS _row",
        )

    words_sql = ", ".join(
        f"bit_or(if(_word = {word}, _bits, 0))" for word in range(_WORDS_PER_ROW)
    )
    bloom = (
        with_bit_positions(keys_df)
        .groupBy("_row")
        .agg(expr(f"array({words_sql}) AS _words"))
    )
    probed = with_bit_positions(df).join(broadcast(bloom), "_row")
    return probed.filter("_words[_word] & _bits = _bits").selectExpr(*df.columns)
