"""Test language identification against a naive Bayes reference and held-out texts in synthetic languages."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lastleg.llm.language import fit_languages, identify_languages, keep_languages
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_corpus_df,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

# The first two languages have identical letter frequencies, so only longer n-grams distinguish them.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [syllable[::-1] for syllable in SYLLABLES],
    "cc": ("да", "не", "ско", "ви"),
}


def _rows(seed, count):
    rng = random.Random(seed)
    return [
        (n, generate_text(rng, 12, LANGUAGES[lang]), lang)
        for n, lang in enumerate(rng.choices([*LANGUAGES], k=count))
    ]


@pytest.fixture(scope="module")
def training(spark):
    edge_cases = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (1, None, "aa"),
        (2, "123", "letterless"),
    ]
    return with_conflicting_columns(
        make_corpus_df(spark, _rows(16, 150) + edge_cases, "lang string")
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training)


def test_identifies_held_out_texts_case_insensitively(spark, model):
    rows = [
        (n, text.upper() if n % 2 else text, lang) for n, text, lang in _rows(17, 200)
    ]
    predictions = identify_languages(
        make_corpus_df(spark, rows, "truth string"), model
    ).collect()
    assert model.languages == list(LANGUAGES)
    assert all(
        row.lang_pred == row.truth and 0.9 < row.score <= 1 for row in predictions
    )


def test_rejects_unseen_languages(spark, model):
    rng = random.Random(21)
    unseen_languages = [
        ("αλ", "φα", "βη", "τος"),
        ("日", "本", "語", "文"),
        ("qw", "zyx", "fj", "gc"),
    ]
    texts = [
        generate_text(rng, num_words, syllables)
        for syllables in unseen_languages
        for num_words in (12, 20_000)
    ]
    documents = make_corpus_df(spark, enumerate([generate_text(rng, 12), *texts]))

    predictions = identify_languages(documents, model).filter("doc_id > 0").collect()
    assert all(
        row.lang_pred in LANGUAGES and 0 <= row.score < 0.01 for row in predictions
    )
    assert [row.doc_id for row in keep_languages(documents, model).collect()] == [0]


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(18)
    text = f"{generate_text(rng, 20_000, LANGUAGES['aa'])} {generate_text(rng, 60_000, LANGUAGES['bb'])}"
    assert (
        identify_languages(make_corpus_df(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_model_is_independent_of_partitioning(training, model):
    assert np.array_equal(
        fit_languages(training.repartition(7)).log_probabilities,
        model.log_probabilities,
    )


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    documents = with_conflicting_columns(
        make_corpus_df(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 ²"), (2, "данеско ви")])
    )
    predictions = identify_languages(documents, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2
    assert to_sorted_tuples(
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ) == to_sorted_tuples((doc_id, 0.0) for doc_id in (1, 900, 901, 902, None))
    filtered = keep_languages(documents.filter("doc_id < 903"), model)
    assert filtered.columns == documents.columns and filtered.select(
        "doc_id", "score"
    ).collect() == [(2, "mine")]
    assert (
        keep_languages(documents.filter("doc_id < 903"), model, wanted=["aa"]).collect()
        == []
    )


def _hash_ngram_buckets(text, bits):
    normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    for start in range(len(normalized)):
        hash_value = 0
        for character in normalized[start : start + 4]:
            hash_value = (hash_value ^ ord(character)) * 0x9E3779B1 % 2**32
            hash_value ^= hash_value >> 15
            yield hash_value >> (32 - bits)


@pytest.mark.parametrize("max_cells", [2**24, 1500])
def test_scores_match_reference_naive_bayes(spark, max_cells):
    rows = _rows(22, 60)
    model = fit_languages(
        make_corpus_df(spark, rows, "lang string"), max_cells=max_cells
    )
    bits = model.bucket_bits
    doc_counts = Counter(lang for *_, lang in rows)
    ngram_counts = defaultdict(Counter)
    assert len(model.cells) <= max_cells and (bits == 16) == (max_cells == 2**24)
    for _, text, lang in rows:
        ngram_counts[lang].update(_hash_ngram_buckets(text, bits))

    def compute_joint_score(text, prior_weight, likelihood):
        return prior_weight * math.prod(
            likelihood(bucket) ** (1 / 4) for bucket in _hash_ngram_buckets(text, bits)
        )

    space_bucket = next(_hash_ngram_buckets("", bits))
    for row in identify_languages(
        make_corpus_df(spark, enumerate(["a", "Ak, 7 ka!", "ne не", "q", "tenur"])),
        model,
    ).collect():
        unknown_score = compute_joint_score(
            row.text,
            min(doc_counts.values()),
            lambda bucket: (23 / 2**bits + (bucket == space_bucket)) / 24,
        )
        joint_scores = {
            lang: compute_joint_score(
                row.text,
                doc_counts[lang],
                lambda bucket: (counts[bucket] + 0.1)
                / (counts.total() + 0.1 * 2**bits),
            )
            for lang, counts in ngram_counts.items()
        }
        assert row.lang_pred == max(joint_scores, key=joint_scores.get)
        assert row.score == pytest.approx(
            joint_scores[row.lang_pred] / (sum(joint_scores.values()) + unknown_score),
            rel=1e-4,
        )


def test_distinguishes_hundreds_of_languages_and_breaks_ties_by_first_language(spark):
    scripts = [
        [chr(0x4E00 + 5 * n + offset) for offset in range(5)] for n in range(400)
    ]
    rows = [
        (n, generate_text(random.Random(n), 80, script), f"l{n:03}")
        for n, script in enumerate(scripts)
    ]
    model = fit_languages(
        make_corpus_df(spark, [*rows, (400, rows[0][1], "twin")], "lang string")
    )
    predictions = identify_languages(
        make_corpus_df(spark, rows, "truth string"), model
    ).collect()
    assert model.bucket_bits == 16 and all(
        row.lang_pred == row.truth for row in predictions
    )
    assert min(predictions).score == pytest.approx(0.5)


def test_model_without_languages_rejects_only_texts_without_letters(spark):
    documents = make_corpus_df(
        spark, [(1, "kalo", None), (2, "12", None), (3, None, None)], "lang string"
    )
    assert keep_languages(documents, fit_languages(documents)).collect() == [
        (1, "kalo", None)
    ]


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = make_corpus_df(spark, [], "lang string")
    model = fit_languages(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(make_corpus_df(spark, [(1, "kalo")]), model)
        .first()
        .lang_pred
        == "und"
    )
