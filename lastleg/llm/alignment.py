"""Corpus-level token alignment between two tokenizers, used to transfer a model from one to the other.

A is a byte-level BPE loaded from a `tokenizers` file and receives each text with a leading space. B is a SentencePiece
model and adds that space itself. Special tokens are neither added nor recognized. Token boundaries shared by both
tokenizers split the tokens into groups, and any two tokens with overlapping byte ranges form a link.

The first pass computes partial link counts, which `pair_counts` aggregates. The second pass realigns each document and
looks up its links, so neither texts nor tokens are materialized or shuffled in between.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lastleg.llm.aligner import Aligner
from lastleg.llm.batches import offsets, worker_singleton, rebatch_by_bytes, sums
from lastleg.llm.documents import DOCUMENT_KEY, key_columns, text_or_empty
from lastleg.llm.pair_counts import PairCounts, count_pairs, find
from lastleg.llm.steps import checkpoint

_MAX_BUFFERED_COUNTS = 2**20
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups")
_SCORE_COLUMNS = ("n_best", "count_sum")


@dataclass(frozen=True)
class LinkCounts:
    """An aligner for two tokenizers and the corpus-wide link count of each token id pair."""

    aligner: Callable[[], Aligner]
    pairs: PairCounts


def count_links(documents: DataFrame, file_a: str, file_b: str) -> LinkCounts:
    """Count links over each row's full `text`, including duplicate rows. Tokenizer files are read on the driver."""
    get_aligner = worker_singleton(
        documents.sparkSession,
        Aligner,
        Path(file_a).read_text("utf-8"),
        Path(file_b).read_bytes(),
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rebatch_by_bytes(batches):
            aligned = get_aligner().align(batch["text"])
            pairs, lengths = aligned.links()
            word_counts = np.bincount(aligned.sequence, minlength=len(lengths))
            buffer.append(
                _sum_pair_counts(
                    [pa.table({"pair": pairs, "n": word_counts.repeat(lengths)})]
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield from _sum_pair_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from _sum_pair_counts(buffer).to_batches()

    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "pair long, n long"
    )
    return LinkCounts(
        get_aligner, count_pairs(checkpoint(partial_counts.filter("n > 0")))
    )


def align_documents(documents: DataFrame, counts: LinkCounts) -> DataFrame:
    """Return each row's `doc_id`, its token, group and link counts, two scores and its serialized `groups`.

    `n_best` counts links whose pair is the most frequent for its B id, including ties. `count_sum` sums the corpus
    counts of all links. Unseen pairs contribute to neither. `groups` has the format `a1,a2|b1;a3|b2,b3`.

    A text that is null, empty or fails to round-trip in either tokenizer has no tokens, so it gets zeros and empty
    `groups`. Each input row produces one output row, including duplicates and rows with a null id. Other columns are
    ignored, and empty input produces empty output. A very long text needs about 50 times its size in worker memory.
    If the counts are too large for one broadcast, documents are aligned once per shard, with the same result.
    """
    df = documents.select(
        col("doc_id").cast("long"), *key_columns(), text_or_empty().alias("text")
    )
    *earlier_shards, last_shard = counts.pairs.shares()
    shard_scores = []
    for shard in earlier_shards:
        counts_bc = counts.pairs.broadcast(shard)
        shard_scores.append(
            checkpoint(
                _score_alignments(df, counts.aligner, counts_bc)
                .select(*DOCUMENT_KEY, *_SCORE_COLUMNS)
                .distinct()
            )
        )
        counts_bc.destroy()
    if shard_scores:
        partial_totals = (
            reduce(DataFrame.union, shard_scores)
            .groupBy(*DOCUMENT_KEY)
            .agg(*(F.sum(n).alias(f"more_{n}") for n in _SCORE_COLUMNS))
        )
        df = df.join(partial_totals, DOCUMENT_KEY)
    score_exprs = [
        f"{name} + more_{name} AS {name}" if shard_scores else name
        for name in _SCORE_COLUMNS
    ]
    aligned_df = _score_alignments(
        df, counts.aligner, counts.pairs.broadcast(last_shard)
    )
    return aligned_df.selectExpr(
        "doc_id", *_SIZE_COLUMNS, "n_links", *score_exprs, "groups"
    )


def _sum_pair_counts(partial_counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("pair", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return pa.table({"pair": totals["pair"], "n": totals["n_sum"]})


def _score_alignments(
    df: DataFrame, get_aligner: Callable[[], Aligner], counts_bc: Broadcast
) -> DataFrame:
    """Replace the `text` column with alignment metrics, scored against one broadcast shard of pair counts."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            aligned = get_aligner().align(batch["text"])
            pairs, lengths = aligned.links()
            matched, slots = find(counts_bc.value, pairs)
            match_offsets = offsets(np.bincount(matched, minlength=len(pairs)))[
                offsets(lengths)
            ]
            word_metrics = {
                name: aligned.words.field(name).to_numpy() for name in _SIZE_COLUMNS
            } | {
                "n_links": lengths,
                "n_best": sums(counts_bc.value["is_best"][slots], match_offsets),
                "count_sum": sums(counts_bc.value["counts"][slots], match_offsets),
            }
            metrics = {
                name: aligned.total(values) for name, values in word_metrics.items()
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough}
                | metrics
                | {"groups": aligned.groups()}
            )

    passthrough = df.drop("text").columns
    long_fields = ", ".join(
        f"{name} long"
        for name in (*passthrough, *_SIZE_COLUMNS, "n_links", *_SCORE_COLUMNS)
    )
    return df.mapInArrow(score_partition, f"{long_fields}, groups string")
