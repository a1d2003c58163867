"""Parquet tables with atomic commits and idempotent batch writes.

    <table>/data/write=<id>/[<column>=<value>/...]part-*.parquet
    <table>/commits/<version>.json

Spark writes each change to a new folder, which becomes visible only once a commit file lists it. A failed job
therefore leaves the table unchanged, and readers never see a partial write. Files are immutable, and a folder
is deleted only on request, by the run that wrote it. Concurrent writers are not supported.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, input_file_name, lit, regexp_extract
from pyspark.sql.types import StructType

from lastleg.sources.declared import require_schema
from lastleg.sources.files import Freed, Location, OwnedFolder

Audit = Callable[[DataFrame], None]

_COMPACTED_FILE_BYTES = 64 * 2**20
_SMALL_FILE_BYTES = 8 * 2**20

# Folders written by this run and not yet deleted, keyed by table path and then by folder name.
_owned_folders: dict[str, dict[str, OwnedFolder]] = defaultdict(dict)


class BatchOriginMismatch(ValueError):
    """Raised when a batch comes from a different stream checkpoint than the batches already in the table."""


@dataclass(frozen=True)
class Batch:
    """Identifies an input batch so that a table can detect replays.

    Batch numbers increase within a source. If they can reset, `origin` identifies the stream that assigned them.
    """

    source: str
    number: int = 0
    origin: str | None = None


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)
    origins: dict[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()


class Table:
    """A Parquet table that supports appends and full or partial overwrites. Each file is sorted by `key`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self.key = tuple(key)
        self._last_seen: _Commit | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table with the partition columns and sort key from its latest commit."""
        current = cls(spark, path)._current()
        return cls(spark, path, current.partition_by, current.key)

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._current().version

    def exists(self) -> bool:
        return self.version() > 0

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the given values of the table's single partition column.

        Other partitions are pruned before file listing. Later commits do not affect the DataFrame.
        """
        current = self._current()
        if partitions is None:
            return self._scan(current)
        (column,) = self.partition_by
        folders = _group_by_partition(current.folders)
        selected = [
            folder
            for value in set(partitions)
            for folder in folders[f"{column}={value}"]
        ]
        return self._scan(replace(current, folders=selected)).filter(
            col(column).isin(list(partitions))
        )

    def read_additions(self) -> DataFrame:
        """Read all folders except the oldest in each partition."""
        current = self._current()
        appended = [
            folder
            for folders in _group_by_partition(current.folders).values()
            for folder in folders[1:]
        ]
        return self._scan(replace(current, folders=appended))

    def applied(self) -> dict[str, int]:
        """Return the latest committed batch number for each source."""
        return dict(self._current().applied)

    def last_applied(self, source: str) -> int:
        """Return the latest committed batch number for `source`, or -1 if there is none."""
        return self._current().applied.get(source, -1)

    def has_applied(self, batch: Batch | None) -> bool:
        if batch is None:
            return False
        if self._current().origins.get(batch.source, batch.origin) != batch.origin:
            raise BatchOriginMismatch(
                f"{self.path} was written from another checkpoint of the stream {batch.source}"
            )
        return batch.number <= self.last_applied(batch.source)

    def append(
        self, df: DataFrame, batch: Batch | None = None, max_folders: int | None = None
    ) -> None:
        """Append `df` unless the batch has already been applied. Its schema must match the table's.

        If `max_folders` is set, compact with `merge_newest` afterwards so small files do not accumulate.
        """
        if self.has_applied(batch):
            return
        current = self._current()
        if current.schema:
            require_schema(df, StructType.fromJson(current.schema))
        self._change(current, df, current.folders, batch)
        if max_folders:
            self.merge_newest(max_folders)

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        audit: Audit | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the table with `df` unless the batch has already been applied.

        `audit` validates the written data before the commit and can abort it by raising. `rebalance` is
        unnecessary if the data is already clustered by partition.
        """
        if not self.has_applied(batch):
            self._change(self._current(), df, [], batch, audit, rebalance)

    def replace_partition(self, df: DataFrame, **partition_values: int) -> None:
        """Overwrite one partition with the matching rows of `df`, leaving other partitions untouched."""
        for column in self.partition_by:
            df = df.filter(col(column) == partition_values[column])
        partition_suffix = "".join(
            f"/{column}={partition_values[column]}" for column in self.partition_by
        )
        current = self._current()
        retained_folders = [
            folder
            for folder in current.folders
            if not folder.endswith(partition_suffix)
        ]
        self._change(current, df, retained_folders, rebalance=False)

    def delete(self, condition: Column, batch: Batch) -> None:
        """Delete rows matching `condition`, at most once per batch, rewriting only the affected write folders."""
        if self.has_applied(batch):
            return
        current = self._current()
        write_id = regexp_extract(input_file_name(), r".*/data/(write=[^/]+)/", 1)
        write_ids = set(
            self._scan(current)
            .filter(condition)
            .select(write_id.alias("w"))
            .agg(collect_set("w"))
            .first()[0]
        )
        affected_folders = [
            folder
            for folder in current.folders
            if folder.partition("/")[0] in write_ids
        ]
        remaining_df = self._scan(replace(current, folders=affected_folders)).filter(
            ~condition.eqNullSafe(True)
        )
        self._change(
            current,
            remaining_df,
            _exclude_folders(current.folders, affected_folders),
            batch,
        )

    def merge_newest(
        self,
        max_folders: int,
        merge_fn: Callable[[DataFrame, bool], DataFrame] | None = None,
    ) -> None:
        """Compact the newest folders into one in each partition that exceeds `max_folders`.

        A folder is retained while it is larger than all newer ones combined, so large tables are rarely rewritten.
        `merge_fn` receives the rows to compact and a flag indicating whether any older folder is retained.
        """
        current = self._current()
        to_compact = []
        has_older = False
        for folders in _group_by_partition(current.folders).values():
            if len(folders) > max_folders:
                sizes = [
                    Location(self.spark, self._data_folder(folder)).size()
                    for folder in folders
                ]
                num_retained = 0
                while num_retained < len(sizes) - 2 and sizes[num_retained] > sum(
                    sizes[num_retained + 1 :]
                ):
                    num_retained += 1
                to_compact = to_compact + folders[num_retained:]
                has_older = has_older or num_retained > 0
        if to_compact:
            df = self._scan(replace(current, folders=to_compact))
            self._change(
                current,
                merge_fn(df, has_older) if merge_fn else df,
                _exclude_folders(current.folders, to_compact),
            )

    def merge_small_files(self) -> None:
        """Compact folders with a small average file size into one, using `coalesce` to avoid a shuffle."""
        current, folder_sizes = self._current(), {}
        for folder in current.folders:
            location = Location(self.spark, self._data_folder(folder))
            if (size := location.size()) < _SMALL_FILE_BYTES * len(location.names()):
                folder_sizes[folder] = size
        if to_compact := list(folder_sizes):
            df = self._scan(replace(current, folders=to_compact)).coalesce(
                sum(folder_sizes.values()) // _COMPACTED_FILE_BYTES + 1
            )
            self._change(
                current,
                df,
                _exclude_folders(current.folders, to_compact),
                rebalance=False,
            )

    def folders(self) -> list[str]:
        """Return the paths of the data folders in the current snapshot."""
        return [self._data_folder(folder) for folder in self._current().folders]

    def is_own(self) -> bool:
        """Return whether this run wrote all current data folders and is therefore allowed to delete them."""
        return all(
            folder.partition("/")[0] in _owned_folders[self.path]
            for folder in self._current().folders
        )

    def superseded(self) -> list[str]:
        """List folders that were replaced or never committed. They can be deleted once their readers finish."""
        write_ids = Location(self.spark, f"{self.path}/data").names()
        return [self._data_folder(folder) for folder in self._unlisted(write_ids)]

    def discard_superseded(self) -> Freed:
        """Delete the `superseded` folders written by this run. This invalidates DataFrames of older versions."""
        owned, freed = _owned_folders[self.path], Freed()
        for folder in self._unlisted(list(owned)):
            name, _, partition = folder.partition("/")
            freed += (owned[name] if partition else owned.pop(name)).free(partition)
        return freed

    def _unlisted(self, write_ids: list[str]) -> list[str]:
        current = self._current()
        depths = {
            folder.partition("/")[0]: folder.count("/") for folder in current.folders
        }
        leaf_folders = [
            leaf
            for name in write_ids
            for leaf in self._leaves([name], depths.get(name, 0))
        ]
        return _exclude_folders(leaf_folders, current.folders)

    def _current(self) -> _Commit:
        if self._last_seen is None:
            names = Location(self.spark, f"{self.path}/commits").names()
            self._last_seen = (
                self._read_commit(int(names[-1].removesuffix(".json")))
                if names
                else _Commit()
            )
        while self._commit_file(self._last_seen.version + 1).exists():
            self._last_seen = self._read_commit(self._last_seen.version + 1)
        return self._last_seen

    def _data_folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{version:010}.json")

    def _read_commit(self, version: int) -> _Commit:
        return _Commit(**json.loads(self._commit_file(version).read_text()))

    def _scan(self, commit: _Commit) -> DataFrame:
        if commit.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(commit.schema)
        if not commit.folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*map(self._data_folder, commit.folders)).selectExpr(
            *schema.names
        )

    def _new_folder(self, current: _Commit) -> tuple[str, OwnedFolder]:
        name = f"write=v{current.version + 1}-{uuid.uuid4().hex[:12]}"
        folder = _owned_folders[self.path][name] = OwnedFolder(
            self.spark, self._data_folder(name)
        )
        return name, folder

    def _leaves(self, folders: list[str], depth: int) -> list[str]:
        for _ in range(depth):
            listings = (
                (folder, Location(self.spark, self._data_folder(folder)).names())
                for folder in folders
            )
            folders = [
                f"{folder}/{name}" for folder, names in listings for name in names
            ]
        return folders

    def _change(
        self,
        current: _Commit,
        df: DataFrame,
        retained_folders: list[str],
        batch: Batch | None = None,
        audit: Audit | None = None,
        rebalance: bool = True,
    ) -> None:
        if self.partition_by and rebalance:
            # Without the hint every task would write a file to every partition. Large partitions are still split.
            df = df.hint("rebalance", *self.partition_by)
        if self.key:
            df = df.sortWithinPartitions(*self.partition_by, *self.key)
        name, folder = self._new_folder(current)
        df.write.partitionBy(*self.partition_by).parquet(folder.path)
        new_folders = self._leaves([name], len(self.partition_by))
        staged = replace(
            current,
            schema=df.schema.jsonValue(),
            folders=retained_folders + new_folders,
        )
        if audit:
            audit(self._scan(staged))
        self._commit(staged, batch)

    def _commit(self, staged: _Commit, batch: Batch | None = None) -> None:
        commit = replace(
            staged,
            version=staged.version + 1,
            applied=staged.applied | ({batch.source: batch.number} if batch else {}),
            origins=staged.origins
            | ({batch.source: batch.origin} if batch and batch.origin else {}),
            partition_by=self.partition_by,
            key=self.key,
        )
        self._commit_file(commit.version).create_text(json.dumps(asdict(commit)))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = Table(df.sparkSession, path)
    table.replace(df)
    return table.read()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(null_columns).filter("false")


def _group_by_partition(folders: list[str]) -> dict[str, list[str]]:
    """Group folders by partition, oldest first. An unpartitioned table has one group, keyed by the empty string."""
    partitions = defaultdict(list)
    for folder in folders:
        partitions[folder.partition("/")[2]].append(folder)
    return partitions


def _exclude_folders(folders: list[str], to_exclude: list[str]) -> list[str]:
    excluded = set(to_exclude)
    return [folder for folder in folders if folder not in excluded]
