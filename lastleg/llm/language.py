"""Language identification by multinomial naive Bayes over hashed character n-grams.

Text is normalized by lowercasing letters and collapsing each run of non-letters to one space. Training counts the
n-grams of every labelled text, pre-aggregating in each task before Spark sums the results. The model is a sparse
language-by-bucket matrix that stores only observed cells. Scoring multiplies it with each batch's sparse counts.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from lastleg.llm.batches import (
    code_points,
    apply_text_udf,
    map_code_points,
    slice_by_bytes,
    to_python_strings,
)
from lastleg.llm.documents import text_or_empty, unpack_row
from lastleg.llm.steps import checkpoint
from lastleg.sources.scratch import scratch_scope

UNDETERMINED = "und"

_LANGUAGES_IN_MEMORY = 64
_SMOOTHING = 0.1
_SPACE = ord(" ")
_EXPECTED_SPACE_RATIO = 1 / 6
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: the sorted languages, their log priors and their per-bucket n-gram log-probabilities.

    `cells` holds the sorted row-major indices of the observed matrix cells, and `log_probabilities` their values.
    Unobserved cells default to the language's `log_unseen`.
    """

    languages: list[str]
    log_priors: np.ndarray
    cells: np.ndarray
    log_probabilities: np.ndarray
    log_unseen: np.ndarray
    longest: int
    bucket_bits: int


def fit_languages(
    documents: DataFrame,
    max_ngram: int = 4,
    bucket_bits: int = 16,
    max_cells: int = 2**24,
) -> LanguageModel:
    """Fit a model on n-grams of 1 to `max_ngram` characters, using rows with a `lang` and a letter in their `text`.

    Duplicate rows count each time. With no eligible rows the model is empty. The number of languages is not limited.
    `max_cells` bounds the broadcast size: if it is exceeded, the number of hash bits is reduced for all languages until
    the model fits. With the defaults, that takes more than 256 languages that each fill every bucket.
    """
    labelled = documents.select(col("lang").cast("string"), text_or_empty()).toDF(
        "lang", "text"
    )
    labelled = labelled.filter(col("lang").isNotNull() & _has_letter())
    doc_counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    language_ids = {language: i for i, language in enumerate(doc_counts)}
    num_buckets = 2**bucket_bits

    def flush_counts(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while totals:
            language, bucket_counts = totals.popitem()
            nonzero = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": language_ids[language] * num_buckets + nonzero,
                    "n": bucket_counts[nonzero],
                }
            )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(num_buckets, np.int64))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for rows in slice_by_bytes(texts):
                    _, buckets = _hash_ngrams(
                        *_extract_letters(to_python_strings(texts[rows])),
                        max_ngram,
                        bucket_bits,
                    )
                    totals[language] += np.bincount(buckets, minlength=num_buckets)
                if len(totals) > _LANGUAGES_IN_MEMORY:
                    yield from flush_counts(totals)
        yield from flush_counts(totals)

    def sum_by_cell(counts: DataFrame, cell_expr: str) -> DataFrame:
        return checkpoint(
            counts.groupBy(expr(f"{cell_expr} AS cell")).agg(F.sum("n").alias("n"))
        )

    with scratch_scope():
        counts, bits = (
            sum_by_cell(labelled.mapInArrow(count_ngrams, "cell long, n long"), "cell"),
            bucket_bits,
        )
        while bits > 1 and counts.count() > max_cells:
            counts, bits = sum_by_cell(counts, "cell div 2"), bits - 1
        cells, cell_counts = (
            column.to_numpy() for column in counts.toArrow().sort_by("cell").columns
        )
    totals = (
        np.bincount(cells >> bits, cell_counts, len(doc_counts)) + _SMOOTHING * 2**bits
    )
    probs = (cell_counts + _SMOOTHING) / totals[cells >> bits], _SMOOTHING / totals
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    log_probs = (np.log(prob).astype(np.float32) for prob in probs)
    return LanguageModel(
        list(doc_counts), np.log(priors), cells, *log_probs, max_ngram, bits
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of each row's full `text`, and its probability as `score`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model is empty. Ties go to the
    first language. Only `text` is read, existing `lang_pred` and `score` columns are replaced, and empty input gives
    empty output. A very long text needs about 100 times its size in worker memory.

    Scores are normalized over an extra background class with the smallest prior and uniform n-gram probabilities, so
    out-of-distribution text, such as another script, scores near 0. A language closely related to a known one may
    still be misclassified as that one.
    """
    predictions = _with_predictions(documents, model)
    return unpack_row(
        predictions, lang_pred=col("verdict.lang_pred"), score=col("verdict.score")
    )


def keep_languages(
    documents: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, predicted to be in a `wanted` language (any by default) with at least `min_score`.

    An empty model cannot classify text, so if `wanted` is None it only drops texts that have no letters.
    """
    if wanted is None and not model.languages:
        return documents.filter(_has_letter())
    wanted = [
        language
        for language in (model.languages if wanted is None else wanted)
        if language != UNDETERMINED
    ]
    is_accepted = col("verdict.lang_pred").isin(wanted) & (
        col("verdict.score") >= min_score
    )
    return unpack_row(_with_predictions(documents, model).filter(is_accepted))


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _with_predictions(documents: DataFrame, model: LanguageModel) -> DataFrame:
    labels = pa.array([*model.languages, UNDETERMINED])
    num_languages = len(model.languages)
    max_ngram = model.longest
    bits = model.bucket_bits
    matrix = documents.sparkSession.sparkContext.broadcast(
        (model.cells, model.log_probabilities, model.log_unseen)
    )
    log_priors = np.append(model.log_priors, model.log_priors.min(initial=0))

    def predict_batch(batch: pa.Array) -> pa.Array:
        texts = to_python_strings(batch)
        label_ids = np.full(len(texts), num_languages)
        scores = np.zeros(len(texts))
        if num_languages:
            rows, columns, counts = _sparse_counts(texts, max_ngram, bits)
            log_probs = chain(
                _iter_language_log_probs(*matrix.value, bits),
                [_unknown_language_log_probs(max_ngram, bits)],
            )
            log_likelihoods = [
                np.bincount(rows, counts * log_prob.take(columns), len(texts))
                for log_prob in log_probs
            ]
            # Each character is counted once per n-gram length, so divide by `max_ngram` to avoid overcounting.
            log_joint = np.stack(log_likelihoods, axis=1) / max_ngram + log_priors
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            label_ids[has_letter] = log_joint[has_letter, :num_languages].argmax(axis=1)
            scores[has_letter] = odds[has_letter, label_ids[has_letter]] / odds[
                has_letter
            ].sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), scores], ["lang_pred", "score"]
        )

    prediction = apply_text_udf(
        predict_batch, "struct<lang_pred: string, score: double>"
    )
    return documents.select(struct("*").alias("row"), prediction.alias("verdict"))


def _iter_language_log_probs(
    cells: np.ndarray, log_probs: np.ndarray, log_unseen: np.ndarray, bits: int
) -> Iterator[np.ndarray]:
    """Yield a dense vector of bucket log-probabilities for each language."""
    row_offsets = np.searchsorted(cells, np.arange(len(log_unseen) + 1) << bits)
    for language_id, (start, end) in enumerate(pairwise(row_offsets)):
        row = np.full(2**bits, log_unseen[language_id])
        row[cells[start:end] - (language_id << bits)] = log_probs[start:end]
        yield row


def _unknown_language_log_probs(max_ngram: int, bits: int) -> np.ndarray:
    """Return the background log-probabilities: uniform, with extra mass for the spaces between words."""
    _, space_bucket = _hash_ngrams(*_extract_letters([""]), 1, bits)
    space_prob = _EXPECTED_SPACE_RATIO / max_ngram
    probs = np.full(2**bits, (1 - space_prob) / 2**bits, np.float32)
    probs[space_bucket] += space_prob
    return np.log(probs)


def _extract_letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes, text_indices = code_points([f" {text} " for text in texts])
    codes = map_code_points(codes, _fold, np.uint32)
    keep_mask = codes != _SPACE
    keep_mask[1:] |= (codes[:-1] != _SPACE) | (text_indices[1:] != text_indices[:-1])
    keep_mask[0] = True
    return codes[keep_mask], text_indices[keep_mask]


def _fold(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _hash_ngrams(
    codes: np.ndarray, text_indices: np.ndarray, max_ngram: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every n-gram."""
    ngram_text_indices = []
    buckets = []
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for offset in range(max_ngram):
        hashes = (hashes[:-1] ^ codes[offset:]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        is_same_text = text_indices[offset:] == text_indices[: len(hashes)]
        ngram_text_indices.append(text_indices[offset:][is_same_text])
        buckets.append(hashes[is_same_text] >> (32 - bits))
    return np.concatenate(ngram_text_indices), np.concatenate(buckets)


def _sparse_counts(
    texts: list[str], max_ngram: int, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text-by-bucket n-gram count matrix in COO format: rows, columns and values."""
    text_indices, buckets = _hash_ngrams(*_extract_letters(texts), max_ngram, bits)
    index_dtype = np.uint32 if len(texts) << bits <= 2**32 else np.int64
    cells, counts = np.unique(
        text_indices.astype(index_dtype) << bits | buckets, return_counts=True
    )
    return *np.divmod(cells.astype(np.int64), 2**bits), counts
