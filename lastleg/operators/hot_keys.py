"""Detect hot keys: those with too many rows for one task, such as a guest account or an order from a stuck app.

Grouping rows by key is fastest in a single shuffle, but that sends all the rows of a hot key to one task.
Operators therefore have two equivalent plans: a direct one for ordinary keys, and a skew-safe one that
distributes a key across tasks. Sampling only selects the plan, so it never affects the result.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    from_json,
    lit,
    when,
    xxhash64,
)

from lastleg.settings import HOT_KEY_ROWS

# Only the most frequent keys are treated as hot, which bounds the broadcast size. Any other key holds under
# 1 / MAX_HOT_KEYS of the rows, which is less than one task's share even on the largest cluster.
MAX_HOT_KEYS = 100_000

# Expected sample count for a key exactly at the threshold. A key with three times as many rows is
# missed with probability below 10**-40.
_EXPECTED_HITS = 100

Plan = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a column: a small DataFrame of their hashes, if any, and whether null is a hot key.

    `every_key` means the input is known to contain only hot keys.
    """

    column: str
    digests: DataFrame | None = None
    has_null: bool = False
    every_key: bool = False

    @classmethod
    def find(cls, rows: DataFrame, column: str) -> "HotKeys":
        """Detect hot keys by sampling `column`. This triggers a job, so pass the base scan, not a derived DataFrame."""
        threshold = HOT_KEY_ROWS.get(rows.sparkSession)
        fraction = min(1.0, _EXPECTED_HITS / threshold)
        counts = (
            rows.select(column)
            .sample(fraction, seed=0)
            .groupBy(_digest(column).alias("_hot"))
            .count()
        )
        top_keys = (
            counts.filter(col("count") > threshold * fraction)
            .orderBy(desc("count"), "_hot")
            .take(MAX_HOT_KEYS)
        )
        hashes = [key_hash for key_hash, _ in top_keys if key_hash is not None]
        hot_keys = cls(column, has_null=len(hashes) < len(top_keys))
        if not hashes:
            return hot_keys
        hash_col = explode(from_json(lit(json.dumps(hashes)), "array<long>"))
        return replace(
            hot_keys,
            digests=rows.sparkSession.range(0, 1, numPartitions=1).select(
                hash_col.alias("_hot")
            ),
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return self._part(rows, hot=True)

    def route(
        self, rows: DataFrame, ordinary: Plan, hot: Plan, unkeyed: Plan | None = None
    ) -> DataFrame:
        """Apply `hot` to rows with a hot key and `ordinary` to the rest, and union the results.

        Pass `unkeyed` if null-key rows need no grouping. It is applied to them only when null is a hot key.
        """
        if self.every_key:
            return hot(rows)
        if self.has_null and unkeyed:
            is_null = col(self.column).isNull()
            keyed_result = replace(self, has_null=False).route(
                rows.filter(~is_null), ordinary, hot
            )
            return keyed_result.unionByName(unkeyed(rows.filter(is_null)))
        if self.digests is None and not self.has_null:
            return ordinary(rows)
        return ordinary(self._part(rows, hot=False)).unionByName(hot(self.among(rows)))

    def apart(
        self, rows: DataFrame, plan: Callable[[DataFrame, "HotKeys"], DataFrame]
    ) -> DataFrame:
        """Split the rows once and run a multi-step plan on each subset, marking its keys as all ordinary or all hot.

        A union after each step would lose the partitioning of the ordinary keys and force another shuffle.
        """
        none_hot = HotKeys(self.column)
        all_hot = HotKeys(self.column, every_key=True)
        return self.route(
            rows,
            ordinary=lambda df: plan(df, none_hot),
            hot=lambda df: plan(df, all_hot),
        )

    def _part(self, rows: DataFrame, hot: bool) -> DataFrame:
        is_hot = col(self.column).isNull() if self.has_null else lit(self.every_key)
        if self.digests is not None:
            rows = rows.join(
                broadcast(self.digests), _digest(self.column) == col("_hot"), "left"
            )
            is_hot |= col("_hot").isNotNull()
        return rows.filter(is_hot if hot else ~is_hot).drop("_hot")


def _digest(column: str) -> Column:
    """Hash non-null keys. Collisions are harmless: they only route an ordinary key through the hot-key plan."""
    return when(col(column).isNotNull(), xxhash64(column))
