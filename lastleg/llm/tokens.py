"""Encode texts as token ids using a `tokenizers` file, within a fixed memory budget per worker."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lastleg.llm.batches import (
    merge_by_mask,
    join_by_offsets,
    to_list_array,
    offsets,
    worker_singleton,
    slice_by_bytes,
    to_python_strings,
)

_MAX_CACHE_BYTES = 40 * 2**20
_SLOTS = 2**22
_WORDS_PER_BATCH = 16
_PROBE_WORD = "Unlikelywordé,"
_PROBE_TEXT = " It's one  test,\tof 12 3\nwords: é .\r\n\x0b\x0cend "


class WordCache:
    """Memoizes an expensive per-word function. Frequent words appear early, so a full cache stops growing without eviction.

    A lookup probes at most three slots derived from the word's hash and compares only the words stored in them.
    """

    def __init__(self, compute_values: Callable[[pa.Array], pa.Array], most_bytes: int):
        self._function = compute_values
        self._most_bytes = most_bytes
        self._rows = np.zeros(_SLOTS, np.int32)
        self._words = pa.array([b""])
        self._values = compute_values(self._words)

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._values.nbytes

    def get(self, words: pa.BinaryArray) -> pa.Array:
        """Return the value for each word. Cache misses are computed in one batch, so deduplicate `words` first."""
        hashes = np.fromiter(
            map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
        )
        slots = np.zeros_like(hashes)
        is_miss = np.ones(len(words), bool)
        pending = np.arange(len(words))
        for shift in (0, 21, 42):
            slots[pending] = (hashes[pending] >> shift) % _SLOTS
            rows = self._rows[slots[pending]]
            is_miss[pending] = pc.not_equal(self._words.take(rows), words.take(pending))
            pending = pending[is_miss[pending] & (rows > 0)]
        missing_words = words.filter(is_miss)
        is_free = self._rows[slots[is_miss]] == 0
        computed = self._function(missing_words)
        cached = self._values.take(self._rows[slots[~is_miss]])
        self._remember(
            slots[is_miss][is_free],
            missing_words.filter(is_free),
            computed.filter(is_free),
        )
        return merge_by_mask(is_miss, computed, cached)

    def _remember(self, slots: np.ndarray, words: pa.Array, values: pa.Array) -> None:
        if (
            len(words)
            and self.nbytes + words.nbytes + values.nbytes <= self._most_bytes
        ):
            self._rows[slots] = len(self._words) + np.arange(len(words))
            self._words = pa.concat_arrays([self._words, words])
            self._values = pa.concat_arrays([self._values, values])


class _WordBatchEncoder:
    """Encodes a batch of words as one text, cutting the cost by a third, then splits the ids per word by byte offset.

    A batch is split only if its ids decode exactly to its words, lowercased if the tokenizer folds case. Otherwise its
    words are encoded individually, as are all words if the vocabulary is not byte-level.
    """

    def __init__(
        self,
        encode_texts: Callable[[pa.Array], pa.ListArray],
        vocab_bytes: pa.BinaryArray,
    ):
        self._encode_texts = encode_texts
        self._spellings = vocab_bytes
        (decoded,) = to_python_strings(
            decode_to_bytes(encode_texts(pa.array([_PROBE_WORD])), vocab_bytes)
        )
        self._fold = next(
            (
                normalize
                for normalize in (str, str.lower)
                if normalize(_PROBE_WORD) == decoded
            ),
            None,
        )

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        if self._fold is None:
            return self._encode_texts(words)
        batch_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_BATCH), len(words)
        )
        batch_texts = join_by_offsets(words, batch_offsets, b" ")
        ids = self._encode_texts(batch_texts)
        normalized = pc.split_pattern(
            pa.array(
                list(map(self._fold, to_python_strings(batch_texts))), pa.binary()
            ),
            " ",
        )
        is_lossless = np.asarray(
            pc.equal(
                decode_to_bytes(ids, self._spellings), pc.binary_join(normalized, b"")
            )
        )

        tokens = ids.filter(is_lossless).flatten()
        token_offsets = offsets(
            pc.binary_length(self._spellings).take(tokens).to_numpy()
        )
        word_offsets = offsets(
            pc.binary_length(normalized.filter(is_lossless).flatten()).to_numpy()
        )
        ids_per_word = to_list_array(
            tokens, np.searchsorted(token_offsets, word_offsets, "right") - 1
        )
        is_split = is_lossless.repeat(np.diff(batch_offsets))
        return merge_by_mask(
            is_split, ids_per_word, self._encode_texts(words.filter(~is_split))
        )


class Encoder:
    """A tokenizer wrapper that caches token ids per word when splitting on whitespace does not change the encoding.

    This is checked with a probe text. Tokenizers that fail the check encode whole texts instead.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = load_tokenizer(tokenizer_json)
        self._encode_each = partial(
            encode_each,
            tokenizer,
            id_type=pa.from_numpy_dtype(narrowest_id_type(tokenizer)),
        )
        text_ids, word_ids = (
            self._encode_each(pa.array(texts)).flatten()
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._cache = None
        if text_ids.equals(word_ids):
            self._cache = WordCache(
                _WordBatchEncoder(
                    self._encode_each, vocabulary_bytes(tokenizer)
                ).encode,
                _MAX_CACHE_BYTES,
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text, without adding special tokens."""
        if self._cache is None:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        ids = self._cache.get(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids with `end_id` after each text, and per-text lengths including `end_id`."""
        ids = self.encode(texts)
        lengths = ids.value_lengths().to_numpy().astype(np.int64)
        return (
            np.insert(
                ids.flatten().to_numpy().astype(np.uint32), lengths.cumsum(), end_id
            ),
            lengths + 1,
        )


def shared_encoder(spark: SparkSession, tokenizer_file: str) -> Callable[[], Encoder]:
    """Return a getter for the per-worker encoder. The tokenizer file is read on the driver."""
    return worker_singleton(spark, Encoder, Path(tokenizer_file).read_text("utf-8"))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Each Spark task is allocated one core, regardless of how many the machine has.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def narrowest_id_type(tokenizer: Tokenizer, *extra_ids: int) -> str:
    return (
        "<u2" if max([*tokenizer.get_vocab().values(), *extra_ids]) < 2**16 else "<u4"
    )


def vocabulary_bytes(tokenizer: Tokenizer) -> pa.BinaryArray:
    """Return the raw bytes for each token id in a byte-level vocabulary, without any end-of-word suffix.

    Byte-level vocabularies map visible bytes to themselves and all other bytes to code points starting at 256.
    """
    byte_decoder = dict(
        enumerate(
            (byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()),
            256,
        )
    )
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return pa.array(
        [
            token.removesuffix(suffix)
            .translate(byte_decoder)
            .encode("latin-1", "replace")
            for token in tokens
        ]
    )


def decode_to_bytes(ids: pa.ListArray, vocab_bytes: pa.BinaryArray) -> pa.BinaryArray:
    """Decode each list of token ids by concatenating the bytes of its tokens."""
    return join_by_offsets(
        vocab_bytes.take(ids.flatten()), offsets(ids.value_lengths().to_numpy()), b""
    )


def encode_each(
    tokenizer: Tokenizer, texts: pa.Array, id_type: pa.DataType = pa.uint32()
) -> pa.ListArray:
    list_type, chunks = pa.list_(id_type), []
    for rows in slice_by_bytes(texts):
        encodings = tokenizer.encode_batch_fast(
            to_python_strings(texts[rows]), add_special_tokens=False
        )
        chunks.append(pa.array([encoding.ids for encoding in encodings], list_type))
    return pa.chunked_array(chunks, list_type).combine_chunks()
