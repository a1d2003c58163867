"""Align byte-level BPE tokens (A) with SentencePiece tokens (B) for a batch of texts.

Neither tokenizer merges a word with the following space, so texts are split there and each distinct segment (a "word")
is encoded and aligned only once. A probe text checks that this split is safe for the given pair of tokenizers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from lastleg.llm.batches import (
    to_binary_array,
    join_by_offsets,
    to_list_array,
    offsets,
    to_python_strings,
    sums,
    to_utf8_bytes,
)
from lastleg.llm.tokens import (
    WordCache,
    encode_each,
    vocabulary_bytes,
    load_tokenizer,
    decode_to_bytes,
)

# A pair of token ids is packed into one integer, with B's id in the high bits and A's in the low bits.
ID_BITS = 32

_MAX_CACHE_BYTES = 64 * 2**20
_SPACE_MARK = "▁"
_PROBE_TEXT = "It's one  of the\ttests, in 12 3\n words: é  .\r\n\n end "

# UTF-8 encodings, as integers, of the non-ASCII characters that either tokenizer may treat as whitespace.
_MULTIBYTE_SPACES = [
    int.from_bytes(character.encode())
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace() or character in f"\u180e{_SPACE_MARK}"
]


@dataclass(frozen=True)
class AlignedTexts:
    """Dictionary-encoded texts. `words` holds `n_a`, `n_b`, `n_groups`, `groups` and `links` per distinct word."""

    words: pa.StructArray
    sequence: np.ndarray
    borders: np.ndarray

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum a metric over the words of each text, given one value per distinct word."""
        return sums(word_values[self.sequence], self.borders)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token id pairs of the distinct words and the number of pairs per word."""
        links = self.words.field("links")
        return links.flatten().to_numpy(), links.value_lengths().to_numpy()

    def groups(self) -> pa.StringArray:
        return join_by_offsets(
            self.words.field("groups").take(self.sequence), self.borders, ";"
        )


class Aligner:
    """Aligns the output of two tokenizers, using a bounded cache of per-word alignments."""

    def __init__(self, definition_a: str, model_b: bytes):
        pair = _TokenizerPair(definition_a, model_b)
        unsplit, per_word = (
            pair.align(_words(pa.array([_PROBE_TEXT]), split)[0]).field("groups")
            for split in (False, True)
        )
        self._cuts_words = unsplit.to_pylist() == [";".join(per_word.to_pylist())]
        self._cache = WordCache(pair.align, _MAX_CACHE_BYTES)

    def align(self, texts: pa.Array) -> AlignedTexts:
        """Align a batch of texts. A text yields no words if it is empty or fails to round-trip in either tokenizer."""
        words, text_offsets = _words(texts, self._cuts_words)
        encoded = words.dictionary_encode()
        alignments = self._cache.get(encoded.dictionary)
        word_indices = encoded.indices.to_numpy()
        is_lossless = (
            sums(alignments.field("n_a").to_numpy()[word_indices] == 0, text_offsets)
            == 0
        )
        lengths = np.diff(text_offsets)
        return AlignedTexts(
            alignments,
            word_indices[is_lossless.repeat(lengths)],
            offsets(lengths * is_lossless),
        )


class _TokenizerPair:
    def __init__(self, definition_a: str, model_b: bytes):
        self._a = load_tokenizer(definition_a)
        self._b = SentencePieceProcessor(model_proto=model_b)
        self._a.encode_special_tokens = True
        self._bytes_a = vocabulary_bytes(self._a)
        self._bytes_b = pa.array(list(map(self._piece_bytes, range(len(self._b)))))

    def align(self, words: pa.BinaryArray) -> pa.StructArray:
        """Align concatenated words by byte offset. Each token boundary ends a link, and each shared one a group."""
        a, b = self._encode(words)
        ends_a = pc.binary_length(self._bytes_a).take(a.flatten()).to_numpy().cumsum()
        ends_b = pc.binary_length(self._bytes_b).take(b.flatten()).to_numpy().cumsum()
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        is_shared = np.diff(ends, prepend=0) == 0
        link_ends = ends[~is_shared]
        group_ends = ends[is_shared]
        word_offsets = np.append(0, ends_a)[offsets(a.value_lengths().to_numpy())]
        link_offsets, group_offsets = (
            np.searchsorted(arr, word_offsets, "right")
            for arr in (link_ends, group_ends)
        )

        link_ids, group_strings = [], []
        for ids, token_ends in ((a.flatten(), ends_a), (b.flatten(), ends_b)):
            link_ids.append(
                ids.to_numpy().astype(np.int64)[np.searchsorted(token_ends, link_ends)]
            )
            token_offsets = np.append(
                0, np.searchsorted(token_ends, group_ends, "right")
            )
            group_strings.append(
                join_by_offsets(ids.cast(pa.string()), token_offsets, ",")
            )
        fields = {
            "n_a": a.value_lengths(),
            "n_b": b.value_lengths(),
            "n_groups": np.diff(group_offsets).astype(np.int32),
            "groups": join_by_offsets(
                pc.binary_join_element_wise(*group_strings, "|"), group_offsets, ";"
            ),
            "links": to_list_array(
                pa.array(link_ids[1] << ID_BITS | link_ids[0]), link_offsets
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _encode(self, words: pa.BinaryArray) -> list[pa.ListArray]:
        """Tokenize space-prefixed words (B adds its own space). A word's id lists are both empty if either is lossy."""
        a = encode_each(self._a, words)
        b = pa.array(
            self._b.encode(
                [word[1:] for word in to_python_strings(words)], num_threads=1
            ),
            a.type,
        )
        is_lossless = np.ones(len(words), bool)
        for ids, vocab_bytes in ((a, self._bytes_a), (b, self._bytes_b)):
            is_lossless &= np.asarray(
                pc.equal(decode_to_bytes(ids, vocab_bytes), words)
            )
        lengths = (ids.value_lengths().to_numpy() * is_lossless for ids in (a, b))
        return [
            to_list_array(ids.filter(is_lossless).flatten(), offsets(sizes))
            for ids, sizes in zip((a, b), lengths)
        ]

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self._b.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._b.is_byte(piece_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )


def _words(texts: pa.Array, split: bool) -> tuple[pa.BinaryArray, np.ndarray]:
    """Prefix each text with a space and return the words with each text's offsets into them.

    If `split` is true, split before every interior space not preceded by whitespace. Otherwise each text is one word.
    """
    prefixed = [b" " + text for text in to_utf8_bytes(texts)]
    data = np.frombuffer(b"".join(prefixed), np.uint8)
    text_offsets = offsets(list(map(len, prefixed)))
    is_start = np.zeros(len(data) + 1, bool)
    if split:
        is_start[1:-1] = (data[1:] == 32) & (data[:-1] > 32)
        non_ascii = np.flatnonzero(is_start[1:-1] & (data[:-1] > 127))
        suffixes = sum(data[non_ascii - i].astype(np.int32) << 8 * i for i in range(3))
        is_start[
            non_ascii[
                np.isin(suffixes, _MULTIBYTE_SPACES)
                | np.isin(suffixes & 0xFFFF, _MULTIBYTE_SPACES)
            ]
            + 1
        ] = False
        is_start[text_offsets[1:] - 1] = False
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    return to_binary_array(data, starts), np.searchsorted(starts, text_offsets)
