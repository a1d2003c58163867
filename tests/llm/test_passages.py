"""Tests for passage deduplication against a brute-force index of all word n-grams."""

import random
from collections import Counter, defaultdict

import pytest

from lastleg.llm.passages import dedup_passages, find_anchors
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus_df,
    to_sorted_tuples,
    with_conflicting_columns,
)


def _brute_force(texts, length):
    ngram_index = defaultdict(list)
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - length + 1):
            ngram_index[tuple(words[start : start + length])].append((doc_id, start))
    originals, duplicates, cross_doc, within_doc = (defaultdict(set) for _ in range(4))
    for occurrences in ngram_index.values():
        counts_by_doc = Counter(doc_id for doc_id, _ in occurrences)
        for i, (doc_id, start) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            words = range(start, start + length)
            (duplicates if i else originals)[doc_id].update(words)
            cross_doc[doc_id].update(words if len(counts_by_doc) > 1 else [])
            within_doc[doc_id].update(words if counts_by_doc[doc_id] > 1 else [])
    return [
        (cross_doc[n], within_doc[n], duplicates[n] - originals[n])
        for n in range(len(texts))
    ]


@pytest.mark.parametrize(
    ("length", "vocabulary", "block_size"), [(50, 500, 256), (50, 500, 3), (12, 2, 100)]
)
def test_repeated_passages_match_brute_force(
    spark, configure, length, vocabulary, block_size
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure(
        "spark.sql.execution.arrow.maxRecordsPerBatch", 17 if vocabulary > 2 else 170
    )
    rng = random.Random(19)

    def generate_words(count):
        return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]

    shared, texts = generate_words(6 * length), [
        ["la"] * (3 * length),
        ["tick", "tock"] * length,
    ]
    for _ in range(40):
        start = rng.randrange(len(shared))
        excerpt = shared[start : start + rng.randint(length - 2, 2 * length)]
        texts.append(
            generate_words(rng.randint(0, 70))
            + excerpt
            + generate_words(rng.randint(0, 70))
        )
    for size in (length - 1, length):
        passage = generate_words(size)
        texts += [["before", *passage], [*passage, "after"]]
    texts += [
        shared[: 2 * length] * 2,
        shared[length:] + generate_words(5) + shared[: 3 * length],
        *[texts[5]] * 30,
        texts[0],
    ]

    documents = make_corpus_df(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
    )
    rows = sorted(dedup_passages(documents, length, block_size).collect())
    for row, words, (cross_doc, within_doc, removed) in zip(
        rows, texts, _brute_force(texts, length), strict=True
    ):
        assert {
            pos for start, end in row.repeats for pos in range(start, end)
        } == cross_doc
        assert {
            pos for start, end in row.self_repeats for pos in range(start, end)
        } == within_doc
        assert row.text.split() == [
            word for n, word in enumerate(words) if n not in removed
        ]
        assert (row.repeated_words, row.removed_words) == (
            len(cross_doc | within_doc),
            len(removed),
        )


def test_preserves_edge_case_rows_and_removes_long_duplicate_passage(spark):
    duplicate_row = (950, "Ünï\n" + LONG_TEXT.replace(" ", "\t ") + "\nend")
    documents = with_conflicting_columns(
        make_corpus_df(spark, [*EDGE_CASE_ROWS, duplicate_row])
    )
    result = dedup_passages(documents)
    expected = [(*row, 0) for row in set(EDGE_CASE_ROWS)] + [(950, "Ünï\nend", 120_000)]

    assert result.columns == [
        *documents.columns,
        "repeats",
        "self_repeats",
        "repeated_words",
        "removed_words",
    ]
    actual = result.filter("spans = 'mine'").select("doc_id", "text", "removed_words")
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected)


def test_long_repetitive_texts_produce_few_anchors(spark):
    documents = make_corpus_df(
        spark, [(1, "la " * 10**6), (2, "do re mi " * 333_333), (3, "la " * 60)]
    )
    assert (
        find_anchors(
            documents.selectExpr("doc_id AS id", "0L AS digest", "text"), 50
        ).count()
        < 12
    )
    rows = sorted(dedup_passages(documents).collect())
    assert [len(row.text.split()) for row in rows] == [50, 52, 0]
    assert [row.repeats for row in rows] == [[(0, 10**6)], [], [(0, 60)]]


def test_empty_input_returns_no_rows(spark):
    assert dedup_passages(make_corpus_df(spark, [])).collect() == []
