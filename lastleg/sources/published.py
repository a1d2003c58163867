"""Published datasets stored in flat folders that any tool can read directly. Each holds the only copy of its data.

    <root>/<section>/<name>/<part>-<change>-<n>.<ending>   current data files only
    <root>/publishing/<name>/changes/<version>.json        manifest listing the current files
    <root>/publishing/<name>/incoming/<change>/            staging area for in-progress writes
    <root>/retired/<name>/<change>/                        archive of replaced files from earlier runs

A change is staged, committed to a manifest, and then moved into place one partition at a time. This library reads via
the manifest, so it sees each commit atomically, and the next writer completes any interrupted moves. Replaced files are
deleted if this run wrote them. Files from earlier runs are never deleted: they are archived in `retired` and reported.
"""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lastleg.sources.files import Location, OwnedFolder
from lastleg.sources.periods import month_period
from lastleg.sources.table import create_empty_df

# Files published by this run, keyed by URI. URIs are never reused.
_owned_files: dict[str, OwnedFolder] = {}


@dataclass(frozen=True)
class DataSize:
    """A row count and the size of the underlying files in bytes."""

    rows: int = 0
    size: int = 0


@dataclass(frozen=True)
class _Change:
    """The manifest of a change. `files` maps each current file name to its staging path, relative to `incoming`."""

    version: int = 0
    token: str = ""
    files: dict[str, str] = field(default_factory=dict)
    basis: str | None = None


@dataclass
class StagedChange:
    """An uncommitted change, with the paths of its staged files (`written`) and of the unchanged files (`kept`)."""

    scan: Callable[[list[str]], DataFrame]
    written: dict[str, str]
    kept: list[str]
    freed: DataSize = DataSize()

    def rows(self) -> DataFrame:
        return self.scan(list(self.written.values()))

    def whole(self) -> DataFrame:
        """Return the full dataset as it will be after the commit."""
        return self.scan([*self.written.values(), *self.kept])

    def take_out(self, part_id: int) -> DataFrame:
        """Exclude one staged partition from publishing and return its rows."""
        return self.scan(
            [
                self.written.pop(name)
                for name in list(self.written)
                if _get_part_id(name) == str(part_id)
            ]
        )


class PublishedFolder(ABC):
    """A dataset with numbered partitions that can be replaced independently. Subclasses define the file format."""

    ending: str

    def __init__(self, spark: SparkSession, root: str, name: str, path: str):
        self.spark = spark
        self.name = name
        self.path = path
        self._changes = f"{root}/publishing/{name}/changes"
        self._incoming = f"{root}/publishing/{name}/incoming"
        self._retired = f"{root}/retired/{name}"

    @abstractmethod
    def write(self, df: DataFrame, folder: str) -> None:
        """Write `df` to a new folder, either in `part=<number>` subfolders or as a single partition."""

    @abstractmethod
    def scan(self, paths: list[str]) -> DataFrame:
        """Read the given files, or recursively read the given folders."""

    def exists(self) -> bool:
        return self._latest().version > 0

    def basis(self) -> str | None:
        """Return the provenance of the data, as recorded by the last writer."""
        return self._latest().basis

    def files(self, part_ids: Collection[int] | None = None) -> list[str]:
        """Return the paths of the current files, optionally limited to the given partitions."""
        published = set(Location(self.spark, self.path).names())
        ids = set(map(str, part_ids or ()))
        selected = {
            name: path
            for name, path in self._latest().files.items()
            if part_ids is None or _get_part_id(name) in ids
        }
        return [
            f"{self.path}/{name}" if name in published else f"{self._incoming}/{path}"
            for name, path in selected.items()
        ]

    def read(self, part_ids: Collection[int] | None = None) -> DataFrame:
        """Read the current rows. The DataFrame stays valid until its files are replaced."""
        return self.scan(self.files(part_ids))

    def superseded(self) -> list[str]:
        """List the unreferenced folders from earlier or interrupted runs. Their owner may delete them at any time."""
        parents = (self._retired, self._incoming)
        current = self.files()
        folders = [
            f"{parent}/{name}"
            for parent in parents
            for name in Location(self.spark, parent).names()
        ]
        unreferenced = (
            folder
            for folder in folders
            if not any(file.startswith(f"{folder}/") for file in current)
        )
        return [
            folder for folder in unreferenced if Location(self.spark, folder).size()
        ]

    def volume(self, paths: list[str]) -> DataSize:
        size_bytes = sum(Location(self.spark, path).size() for path in paths)
        return DataSize(self.scan(paths).count(), size_bytes) if paths else DataSize()

    def stored_rows(self) -> int:
        """Count the rows in all stored files, including staged and archived ones."""
        folders = self.path, self._incoming, self._retired
        return self.scan(
            [folder for folder in folders if Location(self.spark, folder).exists()]
        ).count()

    @contextmanager
    def replacing(
        self,
        df: DataFrame,
        part_ids: Collection[int] | None = None,
        basis: str | None = None,
    ) -> Iterator[StagedChange]:
        """Stage an overwrite of some or all partitions and commit on exit. Raise inside the block to abort it."""
        latest = self._latest()
        change_id = uuid.uuid4().hex[:12]
        self.finish()
        replaced = set(map(str, part_ids or ()))
        retained = {
            name: path
            for name, path in latest.files.items()
            if part_ids is not None and _get_part_id(name) not in replaced
        }
        staging_folder = OwnedFolder(self.spark, f"{self._incoming}/{change_id}")
        try:
            staged_files = self._written(df, staging_folder.path, change_id)
            staged = StagedChange(
                self.scan, staged_files, [f"{self.path}/{name}" for name in retained]
            )
            yield staged
            if not retained and not staged.written:
                staged.written = self._written(
                    self.scan([]), f"{staging_folder.path}/empty", change_id
                )
        except Exception:
            staging_folder.discard()
            raise
        files = retained | {
            name: path.removeprefix(f"{self._incoming}/")
            for name, path in staged.written.items()
        }
        change = _Change(latest.version + 1, change_id, files, basis)
        Location(self.spark, f"{self._changes}/{change.version:010}.json").create_text(
            json.dumps(asdict(change))
        )
        staged.freed = self._settle(change, is_own=True)
        staging_folder.discard()

    def finish(self) -> None:
        """Complete any file moves left pending if the last change was interrupted."""
        if (latest := self._latest()).version:
            self._settle(latest)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the dataset with corrected rows, preserving its provenance (`basis`)."""
        with self.replacing(df, basis=self.basis()):
            pass

    def _latest(self) -> _Change:
        names = Location(self.spark, self._changes).names()
        if not names:
            return _Change()
        return _Change(
            **json.loads(
                Location(self.spark, f"{self._changes}/{names[-1]}").read_text()
            )
        )

    def _written(self, df: DataFrame, folder: str, change_id: str) -> dict[str, str]:
        """Stage `df` and return a mapping from published file name to staging path."""
        self.write(df, folder)
        files = []
        for entry in Location(self.spark, folder).names():
            if entry.startswith("part="):
                file_names = Location(self.spark, f"{folder}/{entry}").names()
                files += [
                    (entry.removeprefix("part="), f"{folder}/{entry}/{name}")
                    for name in file_names
                ]
            else:
                files.append(("part", f"{folder}/{entry}"))
        return {
            f"{part_id}-{change_id}-{index}.{self.ending}": path
            for index, (part_id, path) in enumerate(files)
        }

    def _settle(self, change: _Change, is_own: bool = False) -> DataSize:
        """Sync the published folder with the change's manifest and return the amount of data deleted."""
        folder = Location(self.spark, self.path)
        existing = set(folder.names())
        folder_uri = folder.uri().rstrip("/")
        owned = {
            name: _owned_files.pop(f"{folder_uri}/{name}", None)
            for name in existing - set(change.files)
        }
        freed = self.volume([file.path for file in owned.values() if file])
        for name in sorted(
            existing ^ set(change.files),
            key=lambda name: (_get_part_id(name), name in change.files),
        ):
            path = f"{self.path}/{name}"
            if name in change.files:
                if is_own:
                    _owned_files[f"{folder_uri}/{name}"] = OwnedFolder(self.spark, path)
                Location(self.spark, f"{self._incoming}/{change.files[name]}").move_to(
                    path
                )
            elif owned[name]:
                owned[name].discard()
            else:
                Location(self.spark, path).move_to(
                    f"{self._retired}/{change.token}/{name}"
                )
        return freed


class PublishedSummary(PublishedFolder):
    """A monthly summary in plain Parquet under `published`, partitioned by month (e.g. 202503, or 0 for no month)."""

    ending = "parquet"

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType):
        super().__init__(spark, root, name, f"{root}/published/{name}")
        self.schema = schema

    def write(self, df: DataFrame, folder: str) -> None:
        # Without the hint every task would write a file for every month. Large months are still split.
        df.withColumn("part", month_period()).hint(
            "rebalance", "part"
        ).write.partitionBy("part").parquet(folder)
        if not Location(self.spark, folder).names():
            create_empty_df(self.spark, self.schema).write.mode("append").parquet(
                folder
            )

    def scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


def _get_part_id(name: str) -> str:
    return name.partition("-")[0]
