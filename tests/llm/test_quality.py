"""Tests for quality ranking against a reference fit and held-out texts. The low-quality texts are synthetic."""

import random

import numpy as np
import pytest

from lastleg.llm.quality import (
    extract_features,
    fit_ranker,
    rank,
    score_quality,
    text_features,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)

WORD_CORRUPTIONS = (
    lambda word: f"{word.upper()}!!",
    lambda word: f"{word}###",
    lambda word: f"{word} {word} {word}",
)


def _make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    texts = [generate_text(rng, rng.randint(20, 300)) for _ in range(300)]
    return [
        (
            n,
            (
                f"{text}."
                if n % 5
                else " ".join(map(WORD_CORRUPTIONS[n % 3], text.split()))
            ),
        )
        for n, text in enumerate(texts)
    ]


def test_default_threshold_drops_low_quality_unlabelled_documents(spark, rows):
    labels = _make_labels_df(spark, [(n, int(n % 5 > 0)) for n in range(150)])
    scored = score_quality(make_corpus_df(spark, rows), labels, pass_mark=0.3).collect()
    assert {row.doc_id for row in scored if not row.kept} == set(range(0, 300, 5))
    assert all((row.score >= 0.3) == row.kept and 0 <= row.score <= 1 for row in scored)


def test_strengths_match_reference_bradley_terry_fit(spark):
    rng = np.random.default_rng(13)
    features = rng.random((40, text_features([""]).size)).astype(np.float32)
    features[:2] = [[0], [1]]
    pairs = [
        (0, 1),
        *(
            (a, b)
            for a, b in rng.integers(40, size=(300, 2)).tolist()
            if features[a, 0] > features[b, 0]
        ),
    ]
    basis = np.array(
        [
            [min(max(4 * x - segment, 0), 1) for x in row for segment in range(4)]
            for row in features
        ]
    )
    weights = np.zeros(basis.shape[1])
    for _ in range(4000):
        exp_strengths = np.exp(basis @ weights)
        gradient = sum(
            (basis[a] - basis[b])
            * exp_strengths[b]
            / (exp_strengths[a] + exp_strengths[b])
            for a, b in pairs
        )
        weights += 0.004 * (gradient - weights)

    features_df = spark.createDataFrame(
        list(enumerate(features.tolist())), "doc_id long, features array<float>"
    )
    ranker = fit_ranker(
        features_df, spark.createDataFrame(pairs, "winner_id long, loser_id long")
    )
    actual = [strength for _, strength in sorted(rank(features_df, ranker).collect())]
    assert actual == pytest.approx(basis @ weights, abs=2e-3)


def test_threshold_matches_quantile_of_sorted_strengths(spark, rows):
    labels = _make_labels_df(spark, [(n, int(n % 5 > 0)) for n in range(150)])
    scored = score_quality(
        make_corpus_df(spark, rows + rows[:40]), labels, drop_share=0.37
    ).collect()
    possible_drop_counts = {
        sum(other.strength < row.strength for other in scored) for row in scored
    }
    drop_count = min(
        sorted(possible_drop_counts), key=lambda count: abs(count - 0.37 * len(scored))
    )
    assert [row.kept for row in sorted(scored, key=lambda row: row.strength)] == [
        n >= drop_count for n in range(340)
    ]


def test_explicit_quantile_covers_all_rows_including_edge_cases(spark, rows):
    labels = _make_labels_df(
        spark,
        [(n, int(n % 5 > 0)) for n in range(150)]
        + [(1, 1), (None, 0), (905, None), (7777, 1)],
    )
    documents = with_conflicting_columns(make_corpus_df(spark, rows + EDGE_CASE_ROWS))
    scored = score_quality(
        documents, labels, drop_share=0.6, max_examples=100
    ).collect()
    kept_strengths, dropped_strengths = (
        [row.strength for row in scored if row.kept == is_kept]
        for is_kept in (True, False)
    )
    scores = {row.doc_id: row.score for row in scored}

    assert len(scored) == len(rows + EDGE_CASE_ROWS)
    assert len(dropped_strengths) == pytest.approx(0.6 * len(scored), abs=2) and max(
        dropped_strengths
    ) < min(kept_strengths)
    assert scores[900] == scores[901]


def test_pairwise_preferences_alone_recover_quality_ranking(spark):
    rng = random.Random(13)
    noisy_texts = [
        " ".join(
            w + "#" * (rng.random() < n / 200) for w in generate_text(rng, 400).split()
        )
        for n in range(200)
    ]
    features = extract_features(make_corpus_df(spark, enumerate(noisy_texts)))
    pairs = [sorted(rng.sample(range(0, 200, 2), 2)) for _ in range(600)] + [
        (1, None),
        (1, 7777),
    ]
    ranker = fit_ranker(
        features, spark.createDataFrame(pairs, "winner_id long, loser_id long")
    )
    held_out = np.array(rank(features.filter("doc_id % 2 = 1"), ranker).collect())
    assert np.corrcoef(held_out.T)[0, 1] < -0.95


def test_all_documents_tie_without_labels(spark, rows):
    assert {
        row.strength
        for row in score_quality(
            make_corpus_df(spark, rows[:9]), _make_labels_df(spark, [])
        ).collect()
    } == {0}
    assert (
        score_quality(
            make_corpus_df(spark, []), _make_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
