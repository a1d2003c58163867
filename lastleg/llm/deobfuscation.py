"""Normalise leetspeak, split words and repeated letters with a noisy channel model.

Each character has a set of candidate decodings, each with a channel log-probability. Viterbi decoding finds the most
likely path through that lattice under the channel model and a character language model trained on the corpus. Plain
words have a single path, so only ambiguous spans are decoded.
"""

import math
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lastleg.llm.batches import (
    code_points,
    map_code_points,
    find_true_runs,
    slice_by_bytes,
    to_python_strings,
)
from lastleg.llm.documents import text_or_empty

# Maps each leetspeak digit or symbol to the letters it can represent.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
# Treated as ordinary punctuation unless followed by a word character.
_INNER_ONLY = "!|+"
_SEPARATORS = " .-_*~·\u200b"

# Channel model log-probabilities.
_LOG_PROB_SUBSTITUTION = math.log(0.1)
_LOG_PROB_LITERAL = math.log(0.001)
_LOG_PROB_REPEAT = math.log(0.05)
_LOG_PROB_EXTRA_REPEAT = math.log(0.5)
_LOG_PROB_SEPARATOR = math.log(0.2)

# The 4-gram model's alphabet: a word boundary (0), a to z, and five buckets for other letters.
_NUM_SYMBOLS = 32
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)
# A doubled letter or a space between words is suspect only if the model scores it below this threshold.
_RARE_LOG_THRESHOLD = math.log(0.001)

_OTHER, _LETTER, _SIGN, _INNER_SIGN, _SEPARATOR = range(5)


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit a character n-gram model on all documents, using Witten-Bell smoothing.

    Returns the log-probability of each symbol given each within-word context, in a table of 2**20 entries regardless
    of corpus size. An empty corpus gives a uniform distribution.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS, np.int64)
        for texts in (batch["text"] for batch in batches):
            for row_slice in slice_by_bytes(texts):
                codes, _ = code_points(
                    [f"{text}\n" for text in to_python_strings(texts[row_slice])]
                )
                np.add.at(partition_counts, _ngram_indices(codes), 1)
        observed = np.flatnonzero(partition_counts)
        yield pa.record_batch({"gram": observed, "n": partition_counts[observed]})

    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_ngrams, "gram long, n long"
    )
    ngrams = (
        partial_counts.filter(col("gram") > 0)
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((_NUM_SYMBOLS,) * _NGRAM_ORDER)
    counts.flat[ngrams["gram"].to_numpy()] = ngrams["n"].to_numpy()
    probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for num_dropped_axes in reversed(range(_NGRAM_ORDER)):
        order_counts = counts.sum(axis=tuple(range(num_dropped_axes)))
        num_distinct = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (order_counts + num_distinct * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + num_distinct
        )
    log_probs = np.log(probs).astype(np.float32).ravel()
    # Consecutive word boundaries count as one.
    log_probs[0] = 0
    return log_probs


def deobfuscate(texts: list[str], char_model: np.ndarray) -> list[str]:
    """Return the most likely lowercase decoding of each text. `char_model` comes from `fit_character_model`."""
    texts = [f"{text.lower()}\n" for text in texts]
    codes, row_indices = code_points(texts)
    offsets = np.cumsum([0, *map(len, texts)]).tolist()
    decode = lru_cache(maxsize=None)(lambda span: viterbi(span, char_model))
    parts = [[] for _ in texts]
    cursors = [0] * len(texts)
    for start, end in _find_suspect_spans(codes, char_model):
        row = row_indices[start]
        start = start - offsets[row]
        end = end - offsets[row]
        parts[row] += texts[row][cursors[row] : start], decode(texts[row][start:end])
        cursors[row] = end
    return [
        "".join([*row_parts, text[cursor:-1]])
        for text, row_parts, cursor in zip(texts, parts, cursors)
    ]


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's (decoding, channel log-probability) candidates. An empty decoding is a deletion."""
    for pos, character in enumerate(span):
        if character in LEET:
            candidates = [
                (character, _LOG_PROB_LITERAL),
                *((letter, _LOG_PROB_SUBSTITUTION) for letter in LEET[character]),
            ]
        else:
            candidates = [(character, 0.0)]
        if character in _SEPARATORS:
            candidates.append(("", _LOG_PROB_SEPARATOR))
        elif span.endswith(character, 0, pos):
            candidates.append(
                (
                    "",
                    (
                        _LOG_PROB_EXTRA_REPEAT
                        if span.endswith(character * 2, 0, pos)
                        else _LOG_PROB_REPEAT
                    ),
                )
            )
        yield candidates


def viterbi(span: str, char_model: np.ndarray) -> str:
    """Return the most likely decoding of a span between word boundaries, using n-gram contexts as states."""
    paths = {0: (0.0, None)}
    for candidates in build_lattice(span):
        next_paths = {}
        for decoded, channel_log_prob in candidates:
            symbol = _symbol_id(decoded) if decoded else None
            for context, (score, backpointer) in paths.items():
                if decoded:
                    score += char_model.item(context * _NUM_SYMBOLS + symbol)
                    context = (
                        (context * _NUM_SYMBOLS + symbol) % _NUM_CONTEXTS
                        if symbol
                        else 0
                    )
                if (
                    context not in next_paths
                    or score + channel_log_prob > next_paths[context][0]
                ):
                    next_paths[context] = score + channel_log_prob, (
                        backpointer,
                        decoded,
                    )
        paths = next_paths
    _, backpointer = paths[
        max(
            paths,
            key=lambda context: paths[context][0]
            + char_model.item(context * _NUM_SYMBOLS),
        )
    ]
    reversed_chars = []
    while backpointer:
        backpointer, decoded = backpointer
        reversed_chars.append(decoded)
    return "".join(reversed(reversed_chars))


def log_probability(text: str, char_model: np.ndarray) -> float:
    """Return the log-probability of a text under the language model, without the channel model."""
    return float(char_model[_ngram_indices(code_points([f"{text}\n"])[0])].sum())


def _symbol_id(character: str) -> int:
    if not character.isalpha():
        return 0
    base = unicodedata.normalize("NFD", character.lower())[0]
    return ord(base) - ord("a") + 1 if "a" <= base <= "z" else 27 + ord(base) % 5


def _classify_character(character: str) -> int:
    if character in LEET:
        return _INNER_SIGN if character in _INNER_ONLY else _SIGN
    return (
        _LETTER
        if character.isalpha()
        else _SEPARATOR if character in _SEPARATORS else _OTHER
    )


def _ngram_indices(codes: np.ndarray) -> np.ndarray:
    """Return each character's index into the n-gram table. Contexts do not cross word boundaries."""
    symbols = map_code_points(codes, _symbol_id, np.int32)
    ngrams, lagged_symbols = symbols.copy(), symbols
    for lag in range(1, _NGRAM_ORDER):
        lagged_symbols = (
            symbols[:-1] if lag == 1 else symbols[:-lag] * (lagged_symbols[1:] > 0)
        )
        ngrams[lag:] += lagged_symbols * _NUM_SYMBOLS**lag
    return ngrams


def _find_suspect_spans(
    codes: np.ndarray, char_model: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Return the (start, end) offsets of spans that may be obfuscated.

    These are words with leetspeak or unusual repeated letters, words split by punctuation or an unlikely space, and
    runs of 3 or more single-character words.
    """
    char_classes = map_code_points(codes, _classify_character)
    is_letter = char_classes == _LETTER
    in_word = is_letter | (char_classes == _SIGN)
    in_word[:-1] |= (char_classes[:-1] == _INNER_SIGN) & in_word[1:]
    starts, ends = find_true_runs(in_word)
    if not len(starts):
        return iter(())

    ngrams = _ngram_indices(codes)
    is_repeat = is_letter & (codes == np.roll(codes, 1))
    is_anomaly = in_word & ~is_letter | is_repeat & np.roll(is_repeat, 1)
    is_anomaly[is_repeat] |= char_model[ngrams[is_repeat]] < _RARE_LOG_THRESHOLD
    is_single_char = ends - starts == 1
    gaps = ends[:-1]
    is_separator = (starts[1:] - gaps == 1) & (char_classes[gaps] == _SEPARATOR)
    is_split = is_separator & (
        (codes[gaps] != ord(" "))
        | (_log_odds_of_breaks(gaps, ngrams, char_model) < _RARE_LOG_THRESHOLD)
    )
    is_anomaly[gaps[is_split]] = True
    first_words = np.flatnonzero(
        np.append(
            True, ~(is_split | is_separator & is_single_char[1:] & is_single_char[:-1])
        )
    )
    word_counts = np.diff(first_words, append=len(starts))
    has_letter, has_anomaly = (
        np.logical_or.reduceat(flags, starts[first_words])
        for flags in (is_letter, is_anomaly)
    )
    is_suspect = has_letter & (has_anomaly | (word_counts >= 3))
    return zip(
        starts[first_words[is_suspect]].tolist(),
        ends[(first_words + word_counts - 1)[is_suspect]].tolist(),
    )


def _log_odds_of_breaks(
    gaps: np.ndarray, ngrams: np.ndarray, char_model: np.ndarray
) -> np.ndarray:
    """Return the log-odds of keeping versus removing each word boundary. Only n-grams that overlap it are affected."""
    ngrams = np.pad(ngrams, (0, _NGRAM_ORDER))
    log_odds = char_model[ngrams[gaps]]
    contexts = ngrams[gaps] // _NUM_SYMBOLS
    for offset in range(1, _NGRAM_ORDER):
        split_ngrams = ngrams[gaps + offset]
        symbols = split_ngrams % _NUM_SYMBOLS
        joined_ngrams = contexts * _NUM_SYMBOLS + symbols
        log_odds += char_model[split_ngrams] - char_model[joined_ngrams]
        contexts = np.where(symbols > 0, joined_ngrams % _NUM_CONTEXTS, 0)
    return log_odds
