"""Helpers for processing Arrow text batches in memory-bounded slices within a Spark task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from lastleg.llm.documents import text_or_empty

_SLICE_BYTES = 2**18
_BATCH_BYTES = 2**20
_BYTES_PER_ROW = 64


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of about `target_bytes` to bound memory use. Individual texts are never split."""
    ends = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )
    slice_starts = np.flatnonzero(np.diff(ends // target_bytes, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(texts)])
    )


def rebatch_by_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about 1 MiB of `text`, releasing unused memory after each chunk."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _BATCH_BYTES):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()
    release_unused_memory()


def release_unused_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks and would otherwise hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def worker_singleton[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter that lazily builds one instance per worker from plain broadcast arguments.

    The instance is released when the worker moves on to other work.
    """
    state_bc = spark.sparkContext.broadcast({"arguments": args})

    def get_instance() -> T:
        if "made" not in state_bc.value:
            state_bc.value["made"] = factory(*state_bc.value["arguments"])
        return state_bc.value["made"]

    return get_instance


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to Arrow-style offsets: each segment's start, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sums(values: np.ndarray, segment_offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment of `values`."""
    return np.diff(offsets(values)[segment_offsets])


def to_binary_array(data: np.ndarray, segment_offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy Arrow binary array with one element per segment of `data`."""
    byte_offsets = pa.array(segment_offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(segment_offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def to_list_array(values: pa.Array, segment_offsets: np.ndarray) -> pa.ListArray:
    """Return an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(segment_offsets, pa.int32()), values)


def join_by_offsets(
    parts: pa.Array, segment_offsets: np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(to_list_array(parts, segment_offsets), separator)


def merge_by_mask(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays that were split by a boolean mask, restoring the original order."""
    indices = (
        np.where(is_first, is_first.cumsum(), len(first) + (~is_first).cumsum()) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def iter_group_slices(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows with equal values in all columns."""
    boundaries = (
        np.flatnonzero(np.any([np.diff(column) != 0 for column in columns], axis=0)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(columns[0])])
        if stop
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode("utf-8", "replace") for text in to_utf8_bytes(texts)]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def apply_text_udf(func: Callable[[pa.Array], pa.Array], data_type: str) -> Column:
    """Apply `func` to slices of `text` as an Arrow UDF, treating null as empty. Only `text` is sent to Python."""

    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )
        release_unused_memory()
        return values

    # Mark the UDF nondeterministic so the optimizer does not evaluate it once for a filter and again for the output.
    return arrow_udf(apply, data_type).asNondeterministic()(text_or_empty())


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the index of the text each one belongs to."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return codes, np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) for text in texts]
    )


def map_code_points(
    codes: np.ndarray, func: Callable[[str], int], dtype: type = np.uint8
) -> np.ndarray:
    """Map code points through a lookup table, calling `func` once per distinct code point."""
    counts = np.bincount(codes)
    distinct_codes = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup.take(codes)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
