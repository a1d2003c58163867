"""Packing documents into training sequences by power-of-two decomposition.

See Pouransari et al., "Dataset Decomposition" (2024). Each document is split into pieces by the binary representation
of its length, and pieces of equal length form a bucket. Each piece is its own sequence, so sequences never cross
document boundaries or need padding. Batches from shorter buckets contain more sequences.

Tokens are never shuffled. Each task ranks its pieces locally, and a prefix sum of the task counts gives global ids.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    format_string,
    lit,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lastleg.llm.batches import (
    to_binary_array,
    iter_group_slices,
    offsets,
    rebatch_by_bytes,
)
from lastleg.llm.documents import text_or_empty
from lastleg.llm.steps import constant, checkpoint, with_prefix_sum
from lastleg.llm.tokens import Encoder, shared_encoder
from lastleg.operators.joins import broadcast_if_small

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "shard": pa.string(),
        "rank": pa.int64(),
    }
)


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    batch_tokens: int = 2**19,
    shard: Column | None = None,
) -> DataFrame:
    """Tokenize documents and split them into sequences, one per row, longest pieces first.

    A sequence is `length` tokens at offset `start` of document `doc_id`, which has `doc_tokens` tokens in total. Each
    document ends with `end_id`, so a null or empty text yields only that id. `ids` holds the tokens as little-endian
    uint32. `sequence_id` counts from 0 across buckets, longest first, and `batch` increments every `batch_tokens`
    tokens within a bucket. Buckets preserve input order: by the `shard` string if given, then by partition and row.

    Every row is packed, including duplicates and rows with a null id. Other columns are ignored, and empty input gives
    empty output. The tokenizer file is read on the driver. A worker holds the tokenizer, a bounded cache and a megabyte
    of text, or about 20 times the size of a longer text.
    """
    if max_length.bit_count() != 1 or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    get_encoder = shared_encoder(documents.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_ranks = Counter()
        for batch in rebatch_by_bytes(batches):
            for shard_slice in iter_group_slices(
                batch["shard"].dictionary_encode().indices.to_numpy()
            ):
                yield _split_into_pieces(
                    batch[shard_slice], get_encoder(), end_id, max_length, next_ranks
                )

    shard = format_string(
        "%s %010d", lit("") if shard is None else shard, spark_partition_id()
    )
    texts = documents.select(col("doc_id").cast("long"), text_or_empty(), shard).toDF(
        "doc_id", "text", "shard"
    )
    return _assign_sequence_ids(
        checkpoint(
            texts.mapInArrow(tokenize_and_split, from_arrow_schema(_PIECE_SCHEMA))
        ),
        batch_tokens,
    )


def file_order(documents: DataFrame) -> Column | None:
    """Return a `shard` key for packing in file order, which scans do not preserve, or None without file metadata."""
    try:
        metadata = documents.metadataColumn("_metadata")
    except AnalysisException:
        return None
    return format_string(
        "%s %019d", metadata["file_path"], metadata["file_block_start"]
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new Parquet directory, partitioned by length."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(path)


def decompose_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's document index and length: `max_length` pieces first, then the remainder in powers of two."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] %= 2
    return np.arange(len(doc_lengths)).repeat(counts.sum(axis=1)), np.tile(
        powers, len(doc_lengths)
    ).repeat(counts.ravel())


def _split_into_pieces(
    batch: pa.RecordBatch,
    encoder: Encoder,
    end_id: int,
    max_length: int,
    next_ranks: Counter,
) -> pa.RecordBatch:
    """Tokenize and split documents from a single shard. The pieces are views into one array of token ids."""
    ids, doc_lengths = encoder.encode_documents(batch["text"], end_id)
    doc_indices, lengths = decompose_lengths(doc_lengths, max_length)
    shard = batch["shard"][0].as_py()
    boundaries = offsets(lengths)
    ranks = np.zeros_like(lengths)
    for length, count in zip(*np.unique(lengths, return_counts=True)):
        ranks[lengths == length] = next_ranks[shard, length] + np.arange(count)
        next_ranks[shard, length] += count
    starts = boundaries[:-1] - offsets(doc_lengths)[doc_indices]
    packed_ids = to_binary_array(ids.astype("<u4", copy=False), boundaries)
    columns = (
        batch["doc_id"].take(doc_indices),
        starts,
        lengths,
        doc_lengths[doc_indices],
        packed_ids,
        batch["shard"].take(doc_indices),
        ranks,
    )
    return pa.record_batch(list(columns), schema=_PIECE_SCHEMA)


def _assign_sequence_ids(pieces: DataFrame, batch_tokens: int) -> DataFrame:
    counts = checkpoint(pieces.groupBy("length", "shard").count())
    shard_offsets = checkpoint(
        with_prefix_sum(counts, [desc("length"), "shard"], col("count"), "first")
    )
    bucket_starts = constant(
        dict(shard_offsets.groupBy("length").agg(F.min("first")).collect()),
        "map<string,long>",
    )
    sequence_id = col("first") + col("rank")
    token_offset = (sequence_id - bucket_starts[col("length").cast("string")]) * col(
        "length"
    )
    return pieces.join(broadcast_if_small(shard_offsets), ["length", "shard"]).select(
        sequence_id.alias("sequence_id"),
        "length",
        floor(token_offset / batch_tokens).alias("batch"),
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    )
