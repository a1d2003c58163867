"""Small-file I/O and directory listings on any Hadoop-compatible file system configured in Spark."""

import uuid
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of every input file from Spark's own listing, including empty files that yield no rows."""
    spark = df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def get_input_bytes(df: DataFrame) -> int:
    """Return the total bytes of a DataFrame's input files. Lists each directory once and runs no Spark job."""
    names_by_dir = defaultdict(set)
    for uri in df.inputFiles():
        directory, _, name = unquote(uri).rpartition("/")
        names_by_dir[f"{directory}/"].add(name)
    return sum(
        Location(df.sparkSession, directory).size_of(names)
        for directory, names in names_by_dir.items()
    )


@dataclass(frozen=True)
class Freed:
    """The number of deleted files and their total size in bytes."""

    files: int = 0
    size: int = 0

    def __add__(self, other: "Freed") -> "Freed":
        return Freed(self.files + other.files, self.size + other.size)


class Location:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def size_of(self, names: Collection[str]) -> int:
        """Return the total size in bytes of the named files in this directory."""
        entries = self._system.listStatus(self._handle)
        return sum(
            entry.getLen() for entry in entries if entry.getPath().getName() in names
        )

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, as Spark reports it for input files."""
        return self._system.makeQualified(self._handle).toUri().toString()

    def address(self) -> str:
        """Return the fully qualified path, which resolves the same way in any process."""
        return self._system.makeQualified(self._handle).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raises `FileExistsError` if it already exists.

        Concurrent writers are reliably detected only on file systems where rename never overwrites, such as HDFS.
        """
        temp_file = Location(
            self._spark,
            f"{self._handle.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._handle, self._handle):
            raise FileExistsError(f"another writer has created {self.path}")

    def move_to(self, path: str) -> None:
        """Move this file or directory to `path`, which must not exist, and point this object at the new path."""
        target = Location(self._spark, path)
        self._system.mkdirs(target._handle.getParent())
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise FileExistsError(f"cannot move {self.path} to {path}")
        self.path, self._handle = path, target._handle


class OwnedFolder(Location):
    """A directory owned by this run. It must not already exist, and only owned directories are ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} is there already")

    def discard(self, subdir: str = "") -> None:
        """Recursively delete this directory or one of its subdirectories."""
        self._system.delete(
            Location(self._spark, f"{self.path}/{subdir}")._handle, True
        )

    def free(self, subdir: str = "") -> Freed:
        """Delete like `discard`, and return the number and total size of the deleted files."""
        target = Location(self._spark, f"{self.path}/{subdir}")
        if not target.exists():
            return Freed()
        summary = self._system.getContentSummary(target._handle)
        self.discard(subdir)
        return Freed(summary.getFileCount(), summary.getLength())


class ScratchFolder(OwnedFolder):
    """A uniquely named temporary directory, deleted on application exit or earlier on request."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir.rstrip('/')}/lastleg-{uuid.uuid4().hex}")
        self._system.mkdirs(self._handle)
        self._system.deleteOnExit(self._handle)

    def discard(self, subdir: str = "") -> None:
        super().discard(subdir)
        if not subdir:
            self._system.cancelDeleteOnExit(self._handle)
