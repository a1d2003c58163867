"""Score texts for toxicity after deobfuscation.

No word list is used. Each deobfuscated text becomes a sparse vector of hashed n-grams: whole words, plus prefixes of
four to seven letters that approximate stems. A logistic regression is fitted on their densities. Following Wang and
Manning, "Baselines and Bigrams" (2012), each n-gram is first scaled by how much more frequent it is in toxic examples
than in clean ones. N-grams that are not more frequent get a zero scale, keeping the model sparse without a size limit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, ln, struct

from lastleg.llm.batches import (
    code_points,
    apply_text_udf,
    map_code_points,
    rebatch_by_bytes,
    find_true_runs,
    to_python_strings,
)
from lastleg.llm.deobfuscation import fit_character_model, deobfuscate
from lastleg.llm.documents import sample_labels, unpack_row
from lastleg.llm.logistic import SparseRows, fit_sparse_logistic, logistic
from lastleg.llm.rolling_hash import RollingHash, mix_bits
from lastleg.llm.steps import checkpoint
from lastleg.sources.scratch import scratch_scope

_BUCKET_BITS = 24
_STEM_LENGTHS = (4, 5, 6, 7)

# Each n-gram is smoothed with this pseudocount, and only the part of its log-ratio above the margin is used.
_PRIOR_COUNT = 20
_MARGIN = 0.5
# Density is occurrences per `_DENSITY_WORDS` words. Length is smoothed so one hit in a short text does not dominate.
_DENSITY_WORDS = 300
_ADDED_WORDS = 100
_RIDGE = 0.2
# A large constant feature leaves the intercept almost unaffected by the ridge penalty.
_INTERCEPT_SCALE = 50.0


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, sorted feature `buckets` with their `weights`, and the intercept (baseline log-odds)."""

    characters: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class NgramCounts:
    """Sparse n-gram counts: the text index, hash bucket, count and density of each observed (text, bucket) pair."""

    texts: np.ndarray
    buckets: np.ndarray
    uses: np.ndarray
    densities: np.ndarray

    def among(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the density matrix in COO form (rows, columns, values), with one column per entry of sorted `buckets`."""
        indices = np.flatnonzero(np.isin(self.buckets, buckets, kind="table"))
        return (
            self.texts[indices],
            np.searchsorted(buckets, self.buckets[indices]),
            self.densities[indices],
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> ToxicityModel:
    """Fit the character model on all texts and the classifier on at most `max_examples` labelled examples.

    `labels` holds `doc_id` and `label` (1 is toxic). Null and unmatched labels are ignored, and the lexicographically
    smallest text is used for duplicate ids. Unless both classes are present, the model has no weights and all texts
    get the same score, which is 0.5 if there are no examples.
    """
    char_model = fit_character_model(documents)
    labelled_df = documents.select("doc_id", "text").join(
        broadcast(sample_labels(labels, max_examples)), "doc_id"
    )
    with scratch_scope():
        deduped_df = labelled_df.groupBy("doc_id", "label").agg(
            F.min("text").alias("text")
        )
        train_df = checkpoint(
            deobfuscate_documents(deduped_df, char_model).selectExpr(
                "bigint(doc_id) AS doc_id", "label", "text"
            )
        )
        buckets, scales = _compute_feature_scales(train_df)
        margins = _build_margin_matrix(train_df, buckets, scales)
    weights = fit_sparse_logistic(margins, _RIDGE)
    return ToxicityModel(
        char_model,
        buckets,
        weights[:-1] * scales,
        float(weights[-1] * _INTERCEPT_SCALE),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 to every row, including duplicates, based on its full deobfuscated `text`.

    The score depends only on the text, so identical texts score the same. Null or empty text gets the intercept-only
    score. An existing `score` column is replaced, and empty input produces empty output. A very long text needs about
    60x its size in worker memory.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.characters, model.buckets, model.weights)
    )
    intercept = model.intercept

    def score_batch(texts: pa.Array) -> pa.Array:
        char_model, buckets, weights = broadcast_model.value
        rows, columns, densities = count_ngrams(
            deobfuscate(to_python_strings(texts), char_model)
        ).among(buckets)
        return pa.array(
            logistic(
                np.bincount(rows, densities * weights[columns], len(texts)) + intercept
            )
        )

    scored_df = documents.select(
        struct("*").alias("row"), apply_text_udf(score_batch, "double").alias("score")
    )
    return unpack_row(scored_df, score=col("score"))


def deobfuscate_documents(documents: DataFrame, char_model: np.ndarray) -> DataFrame:
    """Lowercase and deobfuscate the `text` column. Nulls become empty strings."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(char_model)
    deobfuscated = apply_text_udf(
        lambda texts: pa.array(
            deobfuscate(to_python_strings(texts), broadcast_model.value)
        ),
        "string",
    )
    return documents.withColumn("text", deobfuscated)


def count_ngrams(texts: list[str]) -> NgramCounts:
    """Count hashed words and prefixes once per distinct preceding word, so repeated words or lines count only once."""
    codes, text_indices = code_points([f"{text}\n" for text in texts])
    starts, ends = find_true_runs(map_code_points(codes, str.isalpha, bool))
    hasher, text_indices = RollingHash(codes), text_indices[starts].astype(np.uint64)
    word_hashes = hasher.between(starts, ends)
    prev_hashes = np.roll(word_hashes, 1) * (
        np.diff(text_indices.astype(np.int64), prepend=-1) == 0
    )
    _, word_indices = np.unique(
        mix_bits(mix_bits(prev_hashes) + word_hashes) + text_indices, return_index=True
    )
    word_indices = word_indices[prev_hashes[word_indices] != word_hashes[word_indices]]

    def pack_keys(indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return text_indices[indices] << _BUCKET_BITS | hashes >> (64 - _BUCKET_BITS)

    keys = [pack_keys(word_indices, ~word_hashes[word_indices])]
    for length in _STEM_LENGTHS:
        word_indices = word_indices[ends[word_indices] - starts[word_indices] >= length]
        keys.append(
            pack_keys(
                word_indices,
                hasher.between(starts[word_indices], starts[word_indices] + length),
            )
        )
    unique_keys, counts = np.unique(
        np.concatenate(keys).astype(np.int64), return_counts=True
    )
    rows, buckets = np.divmod(unique_keys, 2**_BUCKET_BITS)
    words_per_text = np.bincount(text_indices.astype(np.int64))
    return NgramCounts(
        rows,
        buckets,
        counts,
        np.log1p(counts * _DENSITY_WORDS / (words_per_text[rows] + _ADDED_WORDS)),
    )


def _compute_feature_scales(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets whose toxic-to-clean log-ratio exceeds `_MARGIN`, with the squared excess as each one's scale."""

    def count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            ngrams = count_ngrams(to_python_strings(batch["text"]))
            buckets, columns = np.unique(ngrams.buckets, return_inverse=True)
            toxic_counts = ngrams.uses * batch["label"].to_numpy()[ngrams.texts]
            toxic, total = (
                np.bincount(columns, counts).astype(np.int64)
                for counts in (toxic_counts, ngrams.uses)
            )
            yield pa.record_batch(
                {"bucket": buckets, "toxic": toxic, "clean": total - toxic}
            )

    sum_exprs = "sum(toxic) AS toxic", "sum(clean) AS clean"
    partial_counts_df = train_df.mapInArrow(
        count_by_class, "bucket long, toxic long, clean long"
    )
    counts_df = checkpoint(
        partial_counts_df.groupBy("bucket").agg(*map(expr, sum_exprs))
    )
    toxic_total, clean_total = counts_df.selectExpr(*sum_exprs).first()
    if not toxic_total or not clean_total:
        return np.zeros(0, np.int64), np.zeros(0)
    toxic_fraction = toxic_total / (toxic_total + clean_total)
    ratio = (col("toxic") / toxic_fraction + _PRIOR_COUNT) / (
        col("clean") / (1 - toxic_fraction) + _PRIOR_COUNT
    )
    selected_features_df = counts_df.select(
        "bucket", (ln(ratio) - _MARGIN).alias("excess")
    ).filter("excess > 0")
    table = selected_features_df.toArrow().sort_by("bucket")
    return table["bucket"].to_numpy(), table["excess"].to_numpy() ** 2


def _build_margin_matrix(
    train_df: DataFrame, buckets: np.ndarray, scales: np.ndarray
) -> SparseRows:
    """Collect the scaled densities to the driver, append an intercept column, and negate the rows of clean examples."""
    broadcast_buckets = train_df.sparkSession.sparkContext.broadcast(buckets)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            rows, columns, densities = count_ngrams(
                to_python_strings(batch["text"])
            ).among(broadcast_buckets.value)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "place": columns,
                    "density": densities,
                }
            )

    labels = train_df.select("doc_id", "label").toArrow().sort_by("doc_id")
    features = train_df.mapInArrow(
        extract_features, "doc_id long, place long, density double"
    ).toArrow()
    doc_ids, columns, densities = (
        column.to_numpy() for column in features.sort_by("doc_id").columns
    )
    rows = np.append(
        np.searchsorted(labels["doc_id"].to_numpy(), doc_ids), np.arange(len(labels))
    )
    values = np.append(
        densities * scales[columns], np.full(len(labels), _INTERCEPT_SCALE)
    )
    columns = np.append(columns, np.full(len(labels), len(buckets)))
    return SparseRows(
        rows,
        columns,
        values * (2 * labels["label"].to_numpy() - 1)[rows],
        len(buckets) + 1,
    )
