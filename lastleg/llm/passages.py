"""Find and remove repeated passages with a sparse suffix array.

For each window of `min_words` words, only the suffix at its minimiser is kept: the start of the short n-gram with the
smallest hash, called its head. Identical windows select the same minimiser, so no repeat is missed, while only about
one suffix in sixteen is retained. A window that already occurred in the same text adds no suffix, so a repetitive text
produces very few.

The suffixes are range-sorted twice. The first sort shuffles only hashes and resolves suffixes that are unique or exact
duplicates. The rest are sorted again with their words, and adjacent suffixes are compared to extend each match in both
directions. Partitions and blocks are split by size, even within the most frequent passage, and matches that reach a
boundary are carried across it. This prevents a hot key from being concentrated in one task.

Words are compared by 32-bit hashes, so a collision extends about one match in four billion past a differing word.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, expr, struct
from pyspark.sql.pandas.types import from_arrow_type

from lastleg.llm.batches import rebatch_by_bytes, find_true_runs, to_utf8_bytes
from lastleg.llm.documents import (
    DOCUMENT_KEY,
    deduplicate_by_key,
    key_columns,
    text_or_empty,
    unpack_row,
)
from lastleg.llm.rolling_hash import RollingHash
from lastleg.llm.steps import checkpoint, run_and_checkpoint
from lastleg.llm.suffix_array import (
    ANCHOR_COLUMNS,
    CARRIED,
    COPY,
    MATCH_COLUMNS,
    ORIGINAL,
    SELF_REPEAT,
    UNDECIDED,
    compare_contexts,
    compare_suffixes,
)
from lastleg.operators.joins import filter_by_keys

_WINDOWS_PER_BATCH = 2**15
_SPAN_COLUMNS = (*DOCUMENT_KEY, "first", "last", "status")
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_FIELDS = {
    "text": pa.binary(),
    "repeats": _SPAN_LIST_TYPE,
    "self_repeats": _SPAN_LIST_TYPE,
    "repeated_words": pa.int64(),
    "removed_words": pa.int64(),
}


def dedup_passages(
    documents: DataFrame, min_words: int = 50, block_size: int = 10_000
) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage from the documents' `text`.

    A passage is repeated if its `min_words` words occur anywhere else, ignoring whitespace differences. The first
    occurrence, ordered by `doc_id` (nulls last) and then position, is always kept. `repeats` lists the spans of the
    original text shared with another document, and `self_repeats` lists those repeated within the document, both as
    zero-based, end-exclusive word offsets. `repeated_words` counts the words in either list, and `removed_words` counts
    the words removed.

    Null texts, short texts and texts without repeats are unchanged, and empty input gives empty output. Rows with the
    same id and text are deduplicated by `deduplicate_by_key`. Other columns are preserved unless an output column of
    the same name replaces them. A very long text needs about 30 times its size in worker memory. `block_size` limits
    the number of suffixes compared at once and does not affect the result.
    """

    def collect_spans() -> DataFrame:
        spans = find_repeated_windows(documents, min_words, block_size)
        return spans.groupBy(*DOCUMENT_KEY).agg(
            collect_set(struct("first", "last", "status")).alias("spans")
        )

    def remove_duplicates(texts: pa.Array, spans: pa.Array) -> pa.Array:
        default_result = (None, [], [], 0, 0)
        pairs = zip(to_utf8_bytes(texts), spans)
        results = [
            (
                _remove_repeated_spans(text, text_spans.values, min_words)
                if text_spans.is_valid
                else default_result
            )
            for text, text_spans in pairs
        ]
        return pa.array(results, pa.struct(_RESULT_FIELDS))

    rows = deduplicate_by_key(documents).join(
        run_and_checkpoint(documents.sparkSession, collect_spans), DOCUMENT_KEY, "left"
    )
    affected_text = expr("if(spans IS NULL, '', string(row.text))")
    result = arrow_udf(remove_duplicates, from_arrow_type(pa.struct(_RESULT_FIELDS)))(
        affected_text, "spans"
    )
    columns = {name: col(f"new.{name}") for name in _RESULT_FIELDS} | {
        "text": expr("nvl(string(new.text), row.text)")
    }
    return unpack_row(rows.select("row", result.alias("new")), **columns)


def find_repeated_windows(
    documents: DataFrame, min_words: int, block_size: int
) -> DataFrame:
    """Return repeated window ranges (`first` to `last`) with their document key and `status`. Ranges may overlap."""
    texts = documents.select(*key_columns(), text_or_empty().alias("text"))

    def classify_anchors_by_hash() -> DataFrame:
        candidates = checkpoint(find_anchors(texts, min_words))
        # Salt with the partition id so range partitioning can split anchors even when many rows are identical.
        sorted_anchors = candidates.where(f"status = {UNDECIDED}").selectExpr(
            *ANCHOR_COLUMNS, "spark_partition_id() AS task"
        )
        sorted_anchors = sorted_anchors.orderBy(
            "head", "context", *DOCUMENT_KEY, "task"
        ).drop("task")
        return sorted_anchors.mapInArrow(compare_contexts, candidates.schema).union(
            candidates.where(f"status = {SELF_REPEAT}")
        )

    anchors = run_and_checkpoint(documents.sparkSession, classify_anchors_by_hash)
    suffixes = checkpoint(
        _with_context_words(anchors.where(f"status = {UNDECIDED}"), texts, min_words)
    ).orderBy("right", *DOCUMENT_KEY)
    matches = checkpoint(
        suffixes.mapInArrow(
            partial(compare_suffixes, min_words, block_size),
            _long_columns_ddl(*MATCH_COLUMNS),
        )
    )
    resolved_spans = (
        anchors.select(*_SPAN_COLUMNS)
        .union(matches.select(*_SPAN_COLUMNS))
        .where(f"status NOT IN ({UNDECIDED}, {CARRIED})")
    )
    return resolved_spans.union(
        _match_across_blocks(matches.where(f"status = {CARRIED}"))
    )


def find_anchors(texts: DataFrame, min_words: int) -> DataFrame:
    """Return `ANCHOR_COLUMNS` and `status` for each retained suffix, plus a marker row for each self-repeating text.

    `first` and `last` bound the windows that selected the suffix at `position`, and `context` is the hash of all words
    in those windows.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            anchors_per_text = [
                _find_text_anchors(_hash_words(text), min_words)
                for text in to_utf8_bytes(batch["text"])
            ]
            row_indices = np.arange(len(anchors_per_text)).repeat(
                [anchors.shape[1] for anchors in anchors_per_text]
            )
            yield pa.record_batch(
                [
                    *batch.select(DOCUMENT_KEY).take(row_indices).columns,
                    *np.hstack(anchors_per_text),
                ],
                [*ANCHOR_COLUMNS, "status"],
            )

    return texts.mapInArrow(
        extract_anchors, _long_columns_ddl(*ANCHOR_COLUMNS, "status")
    )


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, text.split()), np.uint32)


def _first_matching_windows(rolling_hash: RollingHash, min_words: int) -> np.ndarray:
    """Return the index of the first occurrence of each window in a text."""
    _, first_indices, inverse = np.unique(
        rolling_hash.windows(min_words), return_index=True, return_inverse=True
    )
    return first_indices[inverse]


def _find_text_anchors(word_hashes: np.ndarray, min_words: int) -> np.ndarray:
    """Return the `find_anchors` output for one text in columnar form, without the document key."""
    self_repeat_marker = np.array([[0, 0, 0, 0, -1, SELF_REPEAT]]).T
    if len(word_hashes) < min_words:
        return self_repeat_marker[:, :0]
    rolling_hash = RollingHash(word_hashes)
    head_words = max(1, min_words * 2 // 5)
    head_hashes = rolling_hash.windows(head_words).view(np.int64)
    windows = sliding_window_view(head_hashes, min_words - head_words + 1)
    min_offsets = [
        windows[start : start + _WINDOWS_PER_BATCH].argmin(axis=1)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH)
    ]
    minimisers = np.concatenate(min_offsets) + np.arange(len(windows))
    first = np.flatnonzero(np.append(True, minimisers[1:] != minimisers[:-1]))
    positions = minimisers[first]
    last = np.append(first[1:], len(windows)) - 1
    context_hashes = rolling_hash.between(first, last + min_words).view(np.int64)
    anchors = np.array(
        [
            head_hashes[positions],
            context_hashes,
            positions,
            first,
            last,
            np.full(len(first), UNDECIDED),
        ]
    )
    if len(set(anchors[0].tolist())) == len(first):
        return anchors
    is_first_occurrence = _first_matching_windows(rolling_hash, min_words) == np.arange(
        len(windows)
    )
    return (
        anchors
        if is_first_occurrence.all()
        else np.hstack(
            [
                anchors[:, np.logical_or.reduceat(is_first_occurrence, first)],
                self_repeat_marker,
            ]
        )
    )


def _with_context_words(
    anchors: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Return the suffix at each anchor, with its windows' word hashes as `left` and `right` context.

    Only texts that have one of these anchors are shuffled.
    """

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            word_hashes = [_hash_words(text) for text in to_utf8_bytes(batch["text"])]
            row_indices = np.arange(len(batch)).repeat(
                batch["anchors"].value_lengths().to_numpy()
            )
            positions, first, last = (
                field.to_numpy() for field in batch["anchors"].flatten().flatten()
            )
            left, right = (
                [
                    word_hashes[row_index][start:end].tobytes()
                    for row_index, start, end in zip(row_indices, starts, ends)
                ]
                for starts, ends in ((first, positions), (positions, last + min_words))
            )
            yield pa.record_batch(
                [
                    *batch.select(DOCUMENT_KEY).take(row_indices).columns,
                    positions,
                    left,
                    right,
                ],
                output_columns,
            )

    output_columns = [*DOCUMENT_KEY, "position", "left", "right"]
    anchors_by_document = anchors.groupBy(*DOCUMENT_KEY).agg(
        expr("collect_set(struct(position, first, last)) AS anchors")
    )
    rows = (
        filter_by_keys(texts, anchors.select("id"))
        .dropDuplicates(DOCUMENT_KEY)
        .join(anchors_by_document, DOCUMENT_KEY)
    )
    return rows.mapInArrow(
        extract_contexts,
        f"{_long_columns_ddl(*DOCUMENT_KEY, 'position')}, left binary, right binary",
    )


def _match_across_blocks(boundary_windows: DataFrame) -> DataFrame:
    """Match windows across block boundaries. Each block contributes one document per window."""
    min_max_exprs = (
        "min(struct(id, digest)) AS earliest",
        "max(struct(id, digest)) AS latest",
    )
    shared_windows = checkpoint(
        boundary_windows.groupBy("content")
        .agg(*map(expr, min_max_exprs))
        .where("earliest != latest")
    )
    status = f"if(struct(id, digest) = earliest, {ORIGINAL}, {COPY})"
    return boundary_windows.join(shared_windows, "content").selectExpr(
        *DOCUMENT_KEY, "first", "last", status
    )


def _remove_repeated_spans(text: bytes, spans: pa.StructArray, min_words: int) -> tuple:
    """Remove duplicate spans, including their trailing whitespace, and return the values for `_RESULT_FIELDS`."""
    text_bytes = np.frombuffer(text, np.uint8)
    offsets = np.append(
        find_true_runs((text_bytes != 32) & ((text_bytes < 9) | (text_bytes > 13)))[0],
        len(text),
    )
    first, last, status = (field.to_numpy() for field in spans.flatten())
    windows = np.arange(len(offsets) - min_words)
    first_matches = (
        _first_matching_windows(RollingHash(_hash_words(text)), min_words)
        if SELF_REPEAT in status
        else windows
    )

    def ranges_to_mask(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            np.cumsum(
                np.bincount(starts, minlength=len(offsets))
                - np.bincount(ends, minlength=len(offsets))
            )
            > 0
        )

    def to_word_mask(window_mask: np.ndarray) -> np.ndarray:
        return ranges_to_mask(windows[window_mask], windows[window_mask] + min_words)

    def flag_matching_windows(span_mask: np.ndarray) -> np.ndarray:
        return np.isin(
            first_matches,
            first_matches[
                ranges_to_mask(first[span_mask], last[span_mask] + 1)[windows]
            ],
            kind="table",
        )

    # A cross-document match is recorded for one occurrence of a window in this text, but applies to all of them.
    is_shared = flag_matching_windows(status != SELF_REPEAT)
    is_copy = flag_matching_windows(status == COPY)
    is_self_repeat = np.bincount(first_matches)[first_matches] > 1
    is_duplicate = is_copy | (first_matches != windows)
    shared_mask = to_word_mask(is_shared)
    self_repeat_mask = to_word_mask(is_self_repeat)
    removed_mask = to_word_mask(is_duplicate) & ~to_word_mask(
        (is_shared | is_self_repeat) & ~is_duplicate
    )
    boundaries = [
        0,
        *offsets[np.column_stack(find_true_runs(removed_mask)).ravel()],
        len(text),
    ]
    deduplicated_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        deduplicated_text,
        list(zip(*find_true_runs(shared_mask))),
        list(zip(*find_true_runs(self_repeat_mask))),
        int((shared_mask | self_repeat_mask).sum()),
        int(removed_mask.sum()),
    )
