"""Rank documents by quality with a Bradley-Terry model and apply a quantile threshold.

A document's strength is a sum of piecewise-linear functions of its text features. The probability that one document is
preferred to another is the logistic function of their difference in strength, so training reduces to logistic
regression on the feature differences of preference pairs. The features describe text structure and are
language-independent.
"""

import math
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, xxhash64

from lastleg.llm.batches import (
    code_points,
    apply_text_udf,
    map_code_points,
    to_python_strings,
)
from lastleg.llm.documents import sample_labels
from lastleg.llm.logistic import fit_logistic, logistic
from lastleg.llm.steps import checkpoint

_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = _KINDS = range(6)
_BINS_PER_FEATURE = 4
_PAIRS_PER_EXAMPLE = 3
# Strengths are clipped and rounded to bound the size of their histogram.
_STRENGTH_LIMIT = 100
_STRENGTH_DECIMALS = 3


@dataclass(frozen=True)
class Ranker:
    """A ranking model holding each feature's training range and a weight for each equal-width bin of that range."""

    lows: np.ndarray
    spans: np.ndarray
    weights: np.ndarray

    def strength(self, features: np.ndarray) -> np.ndarray:
        strength = (
            _encode_piecewise_linear(features, self.lows, self.spans) @ self.weights
        )
        return (
            strength.clip(-_STRENGTH_LIMIT, _STRENGTH_LIMIT).round(_STRENGTH_DECIMALS)
            + 0.0
        )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    pass_mark: float = 0.5,
    max_examples: int = 10_000,
) -> DataFrame:
    """Return each row's `doc_id`, `strength`, quality `score` from 0 to 1, and `kept` flag.

    Preference pairs are built from at most `max_examples` rows of `doc_id` and `label` (1 means high quality).
    `drop_share` is the fraction of documents to reject, lowest strength first. It defaults to the low-quality fraction
    estimated from the labelled examples. The score is the probability of being preferred to a fixed baseline,
    calibrated so that a document reaches `pass_mark` if and only if it is kept.

    Null text is treated as empty, duplicate rows and null ids are scored normally, and documents of equal strength are
    kept or dropped together. All strengths are 0 unless both label classes are present. Other columns are ignored, and
    empty input gives empty output. A very long text needs about 30 times its size in worker memory.
    """
    features = checkpoint(extract_features(documents))
    examples = _collect_sample_features(features, sample_labels(labels, max_examples))
    ranker = fit_ranker(
        features,
        documents.sparkSession.createDataFrame(_sample_preference_pairs(examples)),
        _PAIRS_PER_EXAMPLE * max_examples,
    )
    ranked = checkpoint(rank(features, ranker))
    histogram = ranked.groupBy("strength").count().toArrow().sort_by("strength")
    strengths = histogram["strength"].to_numpy()
    counts = histogram["count"].to_numpy()
    if drop_share is None:
        low_quality_probs = _low_quality_probability(
            ranker.strength(_to_feature_matrix(examples["features"])),
            examples["label"].to_numpy(),
            strengths,
        )
        drop_share = low_quality_probs @ counts / max(counts.sum(), 1)
    margin = col("strength") - _quantile_threshold(strengths, counts, drop_share)
    return ranked.withColumns(
        {"score": 1 / (1 + (1 / pass_mark - 1) * exp(-margin)), "kept": margin > 0}
    )


def extract_features(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the `features` computed from its full text."""

    def compute_features(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(text_features(to_python_strings(batch))), pa.list_(pa.float32())
        )

    return documents.select(
        "doc_id", apply_text_udf(compute_features, "array<float>").alias("features")
    )


def fit_ranker(
    features: DataFrame, preferences: DataFrame, max_pairs: int = 30_000
) -> Ranker:
    """Fit a ranker on at most `max_pairs` rows of `winner_id` and `loser_id`. Pairs with an unknown id are ignored."""
    pairs = preferences.select("winner_id", "loser_id").dropna()
    pairs = pairs.orderBy(xxhash64("winner_id", "loser_id")).limit(max_pairs).toArrow()
    pairs = np.stack([column.to_numpy() for column in pairs.columns])
    feature_table = _collect_sample_features(
        features,
        features.sparkSession.createDataFrame(pa.table({"doc_id": np.unique(pairs)})),
    )
    ids = feature_table["doc_id"].to_numpy()
    feature_matrix = _to_feature_matrix(feature_table["features"])
    winners, losers = np.searchsorted(ids, pairs[:, np.isin(pairs, ids).all(axis=0)])
    feature_mins = feature_matrix.min(axis=0, initial=1)
    feature_ranges = np.maximum(
        feature_matrix.max(axis=0, initial=0) - feature_mins, 0.01
    )
    encoded = _encode_piecewise_linear(feature_matrix, feature_mins, feature_ranges)
    return Ranker(
        feature_mins,
        feature_ranges,
        fit_logistic(encoded[winners] - encoded[losers], ridge=1.0),
    )


def rank(features: DataFrame, ranker: Ranker) -> DataFrame:
    """Return the `doc_id` and predicted `strength` for each row of features."""

    def predict_strength(batch: pa.Array) -> pa.Array:
        return pa.array(ranker.strength(_to_feature_matrix(batch)))

    return features.select(
        "doc_id", arrow_udf(predict_strength, "double")("features").alias("strength")
    )


def text_features(texts: list[str]) -> np.ndarray:
    """Return one feature row per text: character class fractions, followed by word and line statistics."""
    codes, text_indices = code_points(texts)
    class_counts = np.bincount(
        text_indices * len(_KINDS) + map_code_points(codes, _classify_character),
        minlength=len(texts) * len(_KINDS),
    )
    class_counts = class_counts.reshape(len(texts), -1)
    class_fractions = class_counts / np.maximum(
        class_counts.sum(axis=1, keepdims=True), 1
    )
    return np.hstack(
        [class_fractions, [_compute_text_stats(text) for text in texts]]
    ).astype(np.float32)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    return (
        _SPACE
        if character.isspace()
        else _PUNCTUATION if character in ".,;:?'\"()-" else _SYMBOL
    )


def _compute_text_stats(text: str) -> list[float]:
    """Compute word, line and compression statistics for a text.

    In order: log word count, log characters per word, short word ratio, unique word ratio, repeat ratio of the most
    frequent word, consecutive duplicate word ratio, unique line ratio, terminal punctuation ratio and compression
    ratio.
    """
    words = text.split()
    lines = text.splitlines()
    text_bytes = text.encode()
    frequencies = Counter(words)
    length_counts = Counter(map(len, words))
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    return [
        math.log1p(len(words)),
        math.log1p(len(text) / word_count),
        (length_counts[1] + length_counts[2] + length_counts[3]) / word_count,
        len(frequencies) / word_count,
        (max(frequencies.values(), default=1) - 1) / word_count,
        sum(map(eq, words, words[1:])) / word_count,
        len(set(lines)) / line_count,
        sum(line.rstrip().endswith((".", "?", '"')) for line in lines) / line_count,
        min(len(zlib.compress(text_bytes, 1)) / max(len(text_bytes), 1), 1),
    ]


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(features)
        .to_numpy()
        .reshape(-1, text_features([""]).size)
        .astype(float)
    )


def _encode_piecewise_linear(
    features: np.ndarray, feature_mins: np.ndarray, feature_ranges: np.ndarray
) -> np.ndarray:
    """Encode each feature as its relative position in each bin of its range, clipped to [0, 1]."""
    scaled = (features - feature_mins) / feature_ranges * _BINS_PER_FEATURE
    return np.hstack(
        [(scaled - bin_index).clip(0, 1) for bin_index in range(_BINS_PER_FEATURE)]
    )


def _collect_sample_features(features: DataFrame, sample: DataFrame) -> pa.Table:
    """Collect a bounded sample to the driver with one feature row per `doc_id`, sorted by `doc_id`."""
    grouped = features.join(broadcast(sample), "doc_id").groupBy(*sample.columns)
    return grouped.agg(F.min("features").alias("features")).toArrow().sort_by("doc_id")


def _sample_preference_pairs(examples: pa.Table) -> pa.Table:
    """Pair each labelled document with several documents of the opposite label, sampled with a fixed seed."""
    ids = examples["doc_id"].to_numpy().astype(np.int64)
    is_positive = examples["label"].to_numpy() == 1
    ids_by_column = {"winner_id": ids[is_positive], "loser_id": ids[~is_positive]}
    rng = np.random.default_rng(0)
    num_pairs = (
        _PAIRS_PER_EXAMPLE * max(map(len, ids_by_column.values()))
        if all(map(len, ids_by_column.values()))
        else 0
    )
    return pa.table(
        {
            name: rng.permutation(np.resize(doc_ids, num_pairs))
            for name, doc_ids in ids_by_column.items()
        }
    )


def _low_quality_probability(
    labelled_strengths: np.ndarray, labels: np.ndarray, strengths: np.ndarray
) -> np.ndarray:
    signs = np.where(labels == 1, 1.0, -1.0)
    slope, intercept = fit_logistic(
        np.column_stack([labelled_strengths * signs, signs]), ridge=0.01
    )
    return logistic(-slope * strengths - intercept)


def _quantile_threshold(
    strengths: np.ndarray, counts: np.ndarray, quantile: float
) -> float:
    """Return the threshold between sorted histogram bins whose cumulative row fraction is closest to `quantile`."""
    cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
    edges = (
        np.concatenate([strengths[:1] - 2, strengths, strengths[-1:] + 2])
        if len(strengths)
        else np.zeros(2)
    )
    split_index = np.abs(cumulative_counts - quantile * cumulative_counts[-1]).argmin()
    return float(edges[split_index : split_index + 2].mean())
