"""Store intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lastleg.sources.files import ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    # Local mode runs on a single machine, so all tasks share its temp folder.
    return tempfile.gettempdir()


def _new_folder(spark: SparkSession) -> ScratchFolder:
    folder = ScratchFolder(spark, _get_scratch_root(spark))
    scoped_folders = _scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder with the lifetime of the enclosing `scratch_scope`, or of the application if unscoped."""
    return _new_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so they do not accumulate in long-running jobs."""
    scoped_folders: list[ScratchFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.discard()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch folder and read them back, optionally in another session.

    This truncates the lineage like `checkpoint()`. Using Parquet also enables column pruning
    and gives the planner accurate size statistics.
    """
    spark = spark or rows.sparkSession
    return _write_and_read(rows, _new_folder(spark), spark)


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the number of bytes written."""
    folder = _new_folder(rows.sparkSession)
    return _write_and_read(rows, folder, rows.sparkSession), folder.size()


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` repeatedly until the result satisfies `until`, retaining only the latest checkpoint."""
    spark, previous_folder = state.sparkSession, None
    while True:
        folder = _new_folder(spark)
        with scratch_scope():
            state = _write_and_read(step(state), folder, spark)
        if previous_folder:
            previous_folder.discard()
        if until(state):
            return state
        previous_folder = folder


def _write_and_read(
    rows: DataFrame, folder: ScratchFolder, spark: SparkSession
) -> DataFrame:
    rows.write.parquet(f"{folder.path}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
