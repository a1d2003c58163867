"""Upserts and deletes by key that write only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lastleg.operators.joins import KeySet, join_null_safe
from lastleg.sources.periods import PERIOD, Periods, read_pruned
from lastleg.sources.table import Batch, Table

_CHANGE_NO = "change_no"


class KeyedTable:
    """A merge-on-read table stored as a base plus change sets. Reads return each key's rows from its latest change.

    The optional `period` partitions the table and must be derived from the key. When a partition exceeds
    `max_changes` change sets, the newest are compacted to keep reads cheap. Key matching is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_changes: int = 16,
        period: Column | None = None,
    ):
        self.key = tuple(key)
        self._layout = {} if period is None else {PERIOD: period}
        self._table = Table(spark, path, list(self._layout), key)
        self._max_changes = max_changes

    def exists(self) -> bool:
        return self._table.exists()

    def has_applied(self, batch: Batch) -> bool:
        return self._table.has_applied(batch)

    def read(self) -> DataFrame:
        return get_visible_rows(self._table)

    def matching(self, lookup_keys: DataFrame, periods: Periods = None) -> DataFrame:
        """The rows that agree with some row of `wanted` in all of its columns, which must be part of the key.

        They must include its first column. Only the given periods are read.
        """
        if not {self.key[0]} <= set(lookup_keys.columns) <= set(self.key):
            raise ValueError(
                f"{lookup_keys.columns} are not a leading part of the key {self.key}"
            )
        key_set = KeySet(lookup_keys)
        latest_change_no = F.max(_CHANGE_NO).over(Window.partitionBy(*self.key))
        versions = key_set.among(
            read_pruned(self._table, key_set.keys, periods)
        ).withColumn("latest", latest_change_no)
        return _published(
            versions.filter(f"{_CHANGE_NO} = latest AND NOT is_deleted").drop("latest")
        )

    def upsert(
        self, df: DataFrame, batch: Batch, clear: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key, and delete any keys in `clear` that are not in `df`.

        This is a no-op if the batch has already been applied.
        """
        self._table.append(self._as_change(df, clear if self.exists() else None), batch)
        self._table.merge_newest(self._max_changes + 1, self._still_needed)

    def replace(self, df: DataFrame, batch: Batch) -> None:
        """Overwrite the table with `df`, unless the batch has already been applied."""
        self._table.replace(self._as_change(df, None), batch)

    def _as_change(self, df: DataFrame, clear: DataFrame | None) -> DataFrame:
        changes = df.withColumn("is_deleted", lit(False))
        if clear is not None:
            changes = changes.unionByName(
                clear.selectExpr(*self.key, "true AS is_deleted"),
                allowMissingColumns=True,
            )
        return changes.withColumns(
            {_CHANGE_NO: lit(self._table.version())} | self._layout
        )

    def _still_needed(self, changes: DataFrame, has_older_data: bool) -> DataFrame:
        # Tombstones are needed only while an older directory may still contain the deleted key.
        return _latest(changes, changes, self.key).filter(
            lit(has_older_data) | ~col("is_deleted")
        )


def get_current_rows(table: Table) -> DataFrame:
    """Return the latest non-deleted rows of a keyed table, or all rows of any other table."""
    df = table.read()
    if _CHANGE_NO not in df.columns:
        return df
    return _latest(df, table.read_additions(), table.key).filter("NOT is_deleted")


def get_visible_rows(table: Table) -> DataFrame:
    """Return the current rows of any table without the internal metadata columns."""
    return _published(get_current_rows(table))


def _latest(df: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest rows for each key. A join avoids shuffling the base as long as the changes are small."""
    latest_versions = changes.groupBy(*key).agg(F.max(_CHANGE_NO).alias("latest"))
    return (
        join_null_safe(df, latest_versions, key, "left")
        .filter(f"latest IS NULL OR {_CHANGE_NO} = latest")
        .drop("latest")
    )


def _published(df: DataFrame) -> DataFrame:
    return df.drop("is_deleted", _CHANGE_NO, PERIOD)
