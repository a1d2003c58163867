"""Tests for batched word encoding against the tokenizer. The edge-case words and vocabularies are synthetic."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from lastleg.llm import jobs, tokens
from tests.llm.texts import generate_text

# Some of these change length when normalised; others contain special tokens, combining marks or Unicode spaces.
EDGE_CASE_WORDS = "İs ẞ \u212a ΟΔΟΣ e\u0301 \u0301 a\xa0b \u3000 \x1c \x00 \u1100\u1161 \u0958 雨 😀 </w> x</w> IT'S".split(
    " "
)
EDGE_CASE_WORDS += [
    "<|endoftext|>",
    "a<|endoftext|>b",
    "<|ENDOFTEXT|>",
    "",
    "long" * 500,
]


def _load_production_tokenizer():
    return Tokenizer.from_file(jobs.tokenizer_file())


def _make_cased_tokenizer():
    tokenizer = _load_production_tokenizer()
    tokenizer.normalizer = normalizers.NFC()
    return tokenizer


def _make_wordpiece_tokenizer():
    vocab = [
        "[UNK]",
        *(
            prefix + letter
            for prefix in ("", "##")
            for letter in "abcdefghijklmnopqrstuvwxyz"
        ),
    ]
    tokenizer = Tokenizer(
        models.WordPiece({token: 2 * i for i, token in enumerate(vocab)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    return tokenizer


@pytest.mark.parametrize(
    "make",
    [_load_production_tokenizer, _make_cased_tokenizer, _make_wordpiece_tokenizer],
)
def test_edge_case_words_do_not_misalign_adjacent_token_ids(make):
    rng, tokenizer = random.Random(31), make()
    words = [
        f"{word.title()}{number},"
        for number, word in enumerate(generate_text(rng, 1500).split())
    ] + EDGE_CASE_WORDS
    rng.shuffle(words)
    encoder = tokens.Encoder(tokenizer.to_str())
    for texts in (words, [" ".join(reversed(words))], []):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_only_batch_with_edge_case_word_falls_back_to_per_word_encoding(monkeypatch):
    input_sizes, encode_each = [], tokens.encode_each

    def encode_each_spy(tokenizer, texts, id_type):
        input_sizes.append(len(texts))
        return encode_each(tokenizer, texts, id_type)

    monkeypatch.setattr(tokens, "encode_each", encode_each_spy)
    encoder = tokens.Encoder(_load_production_tokenizer().to_str())
    input_sizes.clear()
    encoder.encode(pa.array(["e\u0301", *(f"Été{number}" for number in range(159))]))
    assert input_sizes == [10, 16]
