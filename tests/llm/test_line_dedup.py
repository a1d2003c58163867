"""Tests for line deduplication against a brute-force pairwise edit distance reference."""

import random
from os.path import commonprefix

import pytest

from lastleg.llm.edit_distance import banded_distance, mismatch_positions
from lastleg.llm.edit_join import find_candidates
from lastleg.llm.line_dedup import dedup_lines
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus_df,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)


def _levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def _apply_random_edits(draw, text, num_edits, alphabet):
    for _ in range(num_edits):
        pos = draw.randint(0, len(text))
        text = (
            text[:pos] + draw.choice(["", *alphabet]) + text[pos + draw.randint(0, 1) :]
        )
    return text


def test_banded_distance_matches_levenshtein_up_to_bound(spark):
    rng, bounds = random.Random(14), (0, 1, 2, 5)
    texts = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 3, 8, 20, 90])))
        for _ in range(1500)
    ]
    pairs = [
        (text, _apply_random_edits(rng, text, rng.randint(0, 8), "ab😀"))
        for text in texts
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    for a, b, *actual in df.selectExpr(
        "*", *(banded_distance("a", "b", n) for n in bounds)
    ).collect():
        distance = _levenshtein(a, b)
        assert actual == [min(distance, bound + 1) for bound in bounds]


def test_similar_texts_share_a_mismatch_position_for_any_reference(spark):
    rng, triples = random.Random(16), []
    for _ in range(2000):
        reference = "".join(rng.choices("aaab😀", k=rng.choice([0, 2, 9, 40])))
        text = _apply_random_edits(rng, reference, rng.randint(0, 6), "ab😀")
        triples.append((reference, text, _apply_random_edits(rng, text, 2, "ab😀")))
    df = spark.createDataFrame(triples, "model string, a string, b string")
    mismatch_exprs = [mismatch_positions(name, "model", 2) for name in "ab"]
    for reference, a, positions_a, positions_b in df.selectExpr(
        "model", "a", *mismatch_exprs
    ).collect():
        assert set(positions_a) & set(positions_b) and positions_a[0] == len(
            commonprefix([reference, a])
        )


@pytest.mark.parametrize(("max_edits", "crowd"), [(2, 1000), (2, 1), (3, 3)])
def test_removes_exactly_the_near_duplicates_of_earlier_lines(spark, max_edits, crowd):
    rng = random.Random(15)
    alphabet = "abcdé日xyz01"
    patterns = [
        "".join(rng.choices(alphabet, k=length)) for length in (5, 8, 9, 17, 30)
    ]
    lines = [
        _apply_random_edits(rng, rng.choice(patterns), rng.randint(0, 6), alphabet)
        for _ in range(300)
    ]

    def is_duplicate(line, other):
        comparable = (
            min(len(line), len(other)) >= 8 and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or comparable and _levenshtein(line, other) <= max_edits

    deduped = [
        None if any(is_duplicate(line, other) for other in lines[:n]) else line
        for n, line in enumerate(lines)
    ]
    documents = make_corpus_df(
        spark, [(n, "\n".join(lines[n : n + 6])) for n in reversed(range(0, 300, 6))]
    )
    expected = [
        (n, "\n".join(filter(None, deduped[n : n + 6])), deduped[n : n + 6].count(None))
        for n in range(0, 300, 6)
    ]
    assert to_sorted_tuples(
        dedup_lines(documents, max_edits, 8, crowd=crowd).collect()
    ) == to_sorted_tuples(expected)


def _make_numbered_notices(draw, count):
    return [
        f"Your order number {n:07} has been shipped, thank you"
        for n in draw.sample(range(10**7), count)
    ]


def _make_near_duplicates(draw, count, words=80, lengths=(4,)):
    line = generate_text(random.Random(17), words)
    positions = [draw.randrange(len(line)) for _ in range(count)]
    return [
        line[:pos]
        + "".join(draw.choices("cfgjqwxyz", k=draw.choice(lengths)))
        + line[pos + 1 :]
        for pos in positions
    ]


def test_detects_near_duplicates_edited_at_different_positions(spark):
    lines = list(
        dict.fromkeys(
            _make_near_duplicates(random.Random(18), 150, words=9, lengths=(1, 2, 3, 4))
        )
    )
    expected_ids = [
        n
        for n, line in enumerate(lines)
        if all(_levenshtein(line, other) > 2 for other in lines[:n])
    ]
    deduped_df = dedup_lines(
        make_corpus_df(spark, enumerate(lines)), drop_emptied=True, crowd=4
    )
    assert (
        sorted(row.doc_id for row in deduped_df.collect()) == expected_ids
        and 30 < len(expected_ids) < 120
    )


@pytest.mark.parametrize(
    ("make_lines", "size"),
    [(_make_numbered_notices, 5_000), (_make_near_duplicates, 1_000)],
)
def test_comparison_count_scales_roughly_linearly_with_similar_lines(
    spark, make_lines, size
):
    def count_comparisons(count):
        lines = make_corpus_df(
            spark, enumerate(make_lines(random.Random(19), count))
        ).toDF("rank", "line")
        candidates = find_candidates(lines, max_edits=2, crowd=16)
        return candidates.tested.count() + candidates.pairs.count()

    small_count = count_comparisons(size)
    large_count = count_comparisons(2 * size)
    assert large_count < 2.6 * small_count and large_count < 40 * 2 * size


def test_comparison_count_is_bounded_when_first_lines_have_distant_edits(spark):
    line = generate_text(random.Random(17), 80)
    lines = [
        f"{line[:3]}#{line[3:-3]}##{line[-3:]}",
        *_make_near_duplicates(random.Random(20), 400),
    ]
    edit_positions = [(3, len(line) * 2 // 3 - 9), (len(line) // 3 + 9, len(line) - 3)]
    lines = [
        f"{line[:start]}#{line[start:end]}##{line[end:]}"
        for start, end in edit_positions
    ] + lines
    candidates = find_candidates(
        make_corpus_df(spark, enumerate(lines)).toDF("rank", "line"),
        max_edits=2,
        crowd=16,
    )
    assert candidates.tested.count() < 6 * len(lines)


def test_tie_break_is_deterministic_for_rows_with_same_id_and_text(spark):
    rows = [(1, "the same text", "second"), (1, "the same text", "first")]
    for input_rows in (rows, rows[::-1]):
        assert (
            dedup_lines(
                make_corpus_df(spark, input_rows, "source string"), count_as=None
            ).collect()
            == rows[1:]
        )


def test_handles_edge_case_rows_blank_lines_and_long_near_duplicate(spark):
    extra_rows = [
        (950, f"?{LONG_TEXT}?"),
        (951, "one row twice\n\nnew\n \nnew"),
        (952, "nobody owns this"),
    ]
    documents = with_conflicting_columns(
        make_corpus_df(spark, EDGE_CASE_ROWS + extra_rows)
    )
    result = dedup_lines(documents)
    changed = [
        (950, "", 1),
        (951, "\nnew\n ", 2),
        (952, "nobody owns this", 0),
        (None, "", 1),
    ]
    expected = [
        (*row, 0) for row in set(EDGE_CASE_ROWS) - {(None, "nobody owns this")}
    ] + changed

    assert result.columns == [*documents.columns, "removed_lines"]
    actual = result.filter("line = 'mine' AND kept = 'mine'").select(
        "doc_id", "text", "removed_lines"
    )
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected)


def test_drops_only_documents_emptied_by_deduplication(spark):
    documents = make_corpus_df(
        spark, [(1, "again"), (2, "again\n"), (3, None), (4, " ")]
    )
    deduped_df = dedup_lines(documents, drop_emptied=True, count_as=None)
    assert sorted(deduped_df.collect()) == [(1, "again"), (3, None), (4, " ")]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_corpus_df(spark, [])).collect() == []
