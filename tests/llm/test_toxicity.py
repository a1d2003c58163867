"""Test decoding against brute-force search and scoring against an unhashed reference model. All insults are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from lastleg.llm.deobfuscation import (
    build_lattice,
    log_probability,
    deobfuscate,
    viterbi,
)
from lastleg.llm.logistic import fit_logistic, logistic
from lastleg.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ("nitwit", "blockhead", "dimwits")
OBFUSCATED_INSULTS = {
    "n1tw1t": "nitwit",
    "N!7W!7": "nitwit",
    "n i t w i t": "nitwit",
    "b.l.0.c.k.h.3.@.d": "blockhead",
    "block-head": "blockhead",
    "nit wit": "nitwit",
    "blo ckh ead": "blockhead",
    "dimwit s": "dimwits",
    "bloooooockheaddd": "blockhead",
    "dimwwit$": "dimwits",
}


def _make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def _text(rng, insults):
    return " ".join(f"{generate_text(rng, 20)} {insult}" for insult in [*insults, ""])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    rows = [
        (n, _text(rng, rng.choices(INSULTS, k=2) if n % 5 == 0 else ["", ""]))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 1),
        (900, 0),
        (905, None),
        (None, 1),
        (7777, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(make_corpus_df(spark, rows + EDGE_CASE_ROWS)),
        _make_labels_df(spark, labels),
    )


def test_deobfuscate_restores_insults_and_preserves_plain_text(model):
    obfuscated_texts = [f"Kalo {variant} tenur." for variant in OBFUSCATED_INSULTS]
    assert deobfuscate(obfuscated_texts, model.characters) == [
        f"kalo {insult} tenur." for insult in OBFUSCATED_INSULTS.values()
    ]
    plain_texts = [
        "kalo, 1984 tenur! 3.50 + 12",
        "",
        "日本語",
        generate_text(random.Random(8), 500),
    ]
    assert deobfuscate(plain_texts, model.characters) == plain_texts


def test_split_word_is_joined_at_end_of_text_but_not_across_texts_or_lines(model):
    split_texts = ["kalo nit", "wit tenur", "nit\nwit"]
    assert deobfuscate([*split_texts, "nitwi t"], model.characters) == [
        *split_texts,
        "nitwit",
    ]


def _score_all_decodings(text, char_model):
    scores = {}
    for path in product(*build_lattice(text)):
        decoded = "".join(candidate for candidate, _ in path)
        score = sum(cost for _, cost in path) + log_probability(decoded, char_model)
        scores[decoded] = max(score, scores.get(decoded, score))
    return scores


@pytest.mark.parametrize(
    "written", ["n1tw1t", "nit wit", "k 4 l 0", "m111", "t3nnn-ur", "9|8$$"]
)
def test_viterbi_finds_highest_scoring_path(model, written):
    scores = _score_all_decodings(written, model.characters)
    assert scores[viterbi(written, model.characters)] == pytest.approx(
        max(scores.values()), abs=1e-3
    )


@pytest.mark.parametrize(
    "text", ["Kalo n1twit, t3nur", "sha dimwwwits\nmi b1ockhead", "vo nit wit; pr1do"]
)
def test_decoding_only_ambiguous_spans_matches_best_full_text_decoding(model, text):
    scores = _score_all_decodings(text.lower(), model.characters)
    assert deobfuscate([text], model.characters) == [max(scores, key=scores.get)]


def test_scores_match_dense_model_over_unhashed_ngrams(spark):
    rng = random.Random(11)
    labels = np.array([int(n % 4 == 0) for n in range(120)])
    texts = [
        _text(rng, rng.choices(INSULTS, k=rng.randint(0, 3)) if label else ["", ""])
        for label in labels
    ]
    documents_df = make_corpus_df(spark, enumerate(texts))
    model = fit_toxicity(
        documents_df, _make_labels_df(spark, list(enumerate(labels.tolist())))
    )

    def count_ngrams(words):
        tokens = [
            word for prev_word, word in set(pairwise(["", *words])) if prev_word != word
        ]
        return Counter(
            [
                *tokens,
                *(
                    f"{word[:size]}*"
                    for size in range(4, 8)
                    for word in tokens
                    if len(word) >= size
                ),
            ]
        )

    tokenized_texts = [
        re.findall("[a-z]+", text) for text in deobfuscate(texts, model.characters)
    ]
    ngram_counts = list(map(count_ngrams, tokenized_texts))
    clean, toxic = (
        sum(
            (counts for counts, label in zip(ngram_counts, labels) if label == target),
            Counter(),
        )
        for target in (0, 1)
    )
    toxic_share = toxic.total() / (toxic + clean).total()
    excess_log_ratios = {
        ngram: math.log(
            (toxic[ngram] / toxic_share + 20) / (clean[ngram] / (1 - toxic_share) + 20)
        )
        - 0.5
        for ngram in toxic
    }
    scales = {
        ngram: value**2 for ngram, value in excess_log_ratios.items() if value > 0
    }
    frequencies = np.array(
        [
            [counts[ngram] / (len(tokens) + 100) for ngram in scales]
            for counts, tokens in zip(ngram_counts, tokenized_texts)
        ]
    )
    features = np.column_stack(
        [np.log1p(300 * frequencies) * list(scales.values()), np.full(len(texts), 50)]
    )
    expected = logistic(
        features @ fit_logistic(features * (2 * labels - 1)[:, None], ridge=0.2)
    )
    scored_rows = sorted(score_toxicity(documents_df, model).collect())
    assert [row.score for row in scored_rows] == pytest.approx(expected, abs=1e-4)


def test_model_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(12)
    insults = [
        "".join(rng.choices("cfgjqwxyz", k=3))
        + generate_text(rng, 1, ("ca", "fo", "gu", "zy"))
        for _ in range(1000)
    ]
    rows = [
        (n, " ".join(rng.sample(insults, 250)) if n % 2 else generate_text(rng, 250))
        for n in range(800)
    ]
    model = fit_toxicity(
        make_corpus_df(spark, rows),
        _make_labels_df(spark, [(n, n % 2) for n in range(800)]),
    )
    clean_row, *insult_rows = sorted(
        score_toxicity(
            make_corpus_df(spark, enumerate(["kalo", *insults])), model
        ).collect()
    )
    assert len(model.weights) > 1000 and all(
        row.score > clean_row.score for row in insult_rows
    )


def test_model_trained_on_plain_text_detects_obfuscated_insults(spark, model):
    rng = random.Random(9)
    toxic_rows = [
        (1, _text(rng, [variant] * 2)) for variant in [*OBFUSCATED_INSULTS, *INSULTS]
    ]
    clean_rows = [(0, generate_text(rng, num_words)) for num_words in range(1, 400, 10)]
    scored_rows = score_toxicity(
        make_corpus_df(spark, toxic_rows + clean_rows), model
    ).collect()
    assert [row.text for row in scored_rows if (row.score >= 0.7) != row.doc_id] == []


def test_edge_case_rows_get_same_low_score(spark, model):
    documents_df = with_conflicting_columns(make_corpus_df(spark, EDGE_CASE_ROWS))
    scored_df = score_toxicity(documents_df, model)
    rows = scored_df.select("score", "verdict").collect()
    assert scored_df.columns == documents_df.columns
    assert (
        rows == [(pytest.approx(rows[0].score), "mine")] * len(EDGE_CASE_ROWS)
        and 0 < rows[0].score < 0.1
    )


def test_empty_training_set_gives_neutral_score(spark):
    empty_df = make_corpus_df(spark, [])
    model = fit_toxicity(empty_df, _make_labels_df(spark, []))
    assert score_toxicity(empty_df, model).collect() == []
    assert score_toxicity(
        make_corpus_df(spark, [(1, "n1twit")]), model
    ).first().score == pytest.approx(0.5)
