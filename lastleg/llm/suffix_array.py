"""Compare adjacent entries in a sorted partition of a sparse suffix array, in blocks of bounded size.

Each suffix represents the windows that selected it as their minimizer. Two suffixes share the window starting
`lookback` words before them if they match for that many words to the left and for the rest of the window to the right.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from lastleg.llm.batches import find_true_runs, to_utf8_bytes
from lastleg.llm.documents import DOCUMENT_KEY
from lastleg.llm.rolling_hash import mix_bits

# Match status for a range of a document's windows. In order: duplicated by a later document, duplicate of an earlier
# document, needs a word-level comparison, may match across a block boundary, or repeated within the same document.
ORIGINAL, COPY, UNDECIDED, CARRIED, SELF_REPEAT = range(5)

ANCHOR_COLUMNS = (*DOCUMENT_KEY, "head", "context", "position", "first", "last")
MATCH_COLUMNS = (*DOCUMENT_KEY, "first", "last", "status", "content")


def compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign a `status` to anchors sorted by head, context and document, using only their hashes.

    An anchor with the same context as one in an earlier document is a duplicate in all its windows. The first anchor of
    each context (its leader) is `UNDECIDED` if its head has another context, or may have one in an adjacent partition.
    The remaining anchors have no matches.
    """

    def with_status(rows: pa.RecordBatch, status: int) -> pa.RecordBatch:
        return rows.append_column("status", pa.array(np.full(len(rows), status)))

    last_leader = None
    for batch in batches:
        if last_leader is None:
            yield with_status(batch[:1], UNDECIDED)
        anchors = (
            batch if last_leader is None else pa.concat_batches([last_leader, batch])
        )
        doc_ids, digests, heads, contexts = (
            anchors[name].to_numpy() for name in (*DOCUMENT_KEY, "head", "context")
        )
        is_leader = np.append(
            True, (heads[1:] != heads[:-1]) | (contexts[1:] != contexts[:-1])
        )
        leaders = np.flatnonzero(is_leader)
        leader_by_row = leaders[is_leader.cumsum() - 1]
        is_copy = (doc_ids != doc_ids[leader_by_row]) | (
            digests != digests[leader_by_row]
        )
        same_head = heads[leaders[1:]] == heads[leaders[:-1]]
        yield with_status(anchors.filter(is_copy), COPY)
        yield with_status(anchors.take(np.unique(leader_by_row[is_copy])), ORIGINAL)
        yield with_status(
            anchors.take(
                leaders[np.append(False, same_head) | np.append(same_head, False)]
            ),
            UNDECIDED,
        )
        last_leader = anchors.take(leaders[-1:])
    if last_leader is not None:
        yield with_status(last_leader, UNDECIDED)


def compare_suffixes(
    min_words: int, block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of `MATCH_COLUMNS` for suffixes sorted by `right`. Block boundaries may fall anywhere."""
    for batch in batches:
        for start in range(0, len(batch), block_size):
            yield _extend_matches(batch.slice(start, block_size), min_words)


def _extend_matches(suffixes: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Group adjacent suffixes with a long enough common prefix into runs, then match each run on its left context.

    Only the first and last runs can cross a block boundary. Each of their distinct windows is emitted once as `CARRIED`.
    """
    right, right_lengths = _word_matrix(suffixes["right"], min_words, bytes.ljust)
    left, left_lengths = _word_matrix(suffixes["left"], min_words, bytes.rjust)
    doc_ids, digests, positions = (
        suffixes[name].to_numpy() for name in (*DOCUMENT_KEY, "position")
    )
    doc_ranks = np.unique(
        np.column_stack([doc_ids, digests]), axis=0, return_inverse=True
    )[1].ravel()
    lcp_lengths = np.append(
        0, np.logical_and.accumulate(right[1:] == right[:-1], axis=1).sum(axis=1)
    )
    right_hashes = [np.zeros(len(doc_ids), np.uint64)]
    for word_hashes in right.T:
        right_hashes.append(mix_bits(right_hashes[-1] + word_hashes))

    def build_matches(
        rows: np.ndarray,
        max_lookback: np.ndarray,
        min_lookback: np.ndarray,
        status: int,
        content: np.ndarray,
    ):
        columns = (
            doc_ids[rows],
            digests[rows],
            positions[rows] - max_lookback,
            positions[rows] - min_lookback,
            status,
            content,
        )
        return np.stack(np.broadcast_arrays(*columns))

    is_original, is_copy = np.zeros((2, len(doc_ids), min_words + 1), bool)
    left_hash = np.zeros(len(doc_ids), np.uint64)
    matches = []
    for lookback in range(left_lengths.max() + 1):
        run_ids = np.cumsum(lcp_lengths < min_words - lookback)
        rows = np.flatnonzero(
            (left_lengths >= lookback) & (right_lengths >= min_words - lookback)
        )
        rows = rows[np.lexsort((doc_ranks[rows], left_hash[rows], run_ids[rows]))]
        is_leader = np.diff(run_ids[rows], prepend=0) != 0
        is_leader[1:] |= np.diff(left_hash[rows]) != 0
        leader_by_row = rows[is_leader][is_leader.cumsum() - 1]
        is_later_doc = doc_ranks[rows] != doc_ranks[leader_by_row]
        is_copy[rows[is_later_doc], lookback] = is_original[
            leader_by_row[is_later_doc], lookback
        ] = True
        boundary_rows = rows[~is_later_doc & np.isin(run_ids[rows], run_ids[[0, -1]])]
        window_hashes = (
            mix_bits(left_hash[boundary_rows])
            + right_hashes[min_words - lookback][boundary_rows]
        )
        matches.append(
            build_matches(
                boundary_rows, lookback, lookback, CARRIED, window_hashes.view(np.int64)
            )
        )
        left_hash = mix_bits(left_hash + left[:, -1 - lookback])

    for status, window_mask in ((COPY, is_copy), (ORIGINAL, is_original)):
        starts, ends = find_true_runs(window_mask.ravel())
        rows, min_lookback = np.divmod(starts, window_mask.shape[1])
        matches.append(
            build_matches(
                rows, min_lookback + ends - starts - 1, min_lookback, status, 0
            )
        )
    return pa.record_batch(list(np.hstack(matches)), names=MATCH_COLUMNS)


def _word_matrix(
    column: pa.Array, width: int, pad: Callable[..., bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack word hashes into a zero-padded matrix and return it with each row's unpadded word count."""
    packed = to_utf8_bytes(column)
    item_size = np.uint32().itemsize
    padded = b"".join(
        pad(word_hashes, width * item_size, b"\0") for word_hashes in packed
    )
    return (
        np.frombuffer(padded, np.uint32).reshape(-1, width),
        np.fromiter(map(len, packed), int) // item_size,
    )
