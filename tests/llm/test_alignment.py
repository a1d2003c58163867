"""Test token alignment against a reference that runs both tokenizers on whole texts and counts links naively."""

import hashlib
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lastleg.llm import jobs, pair_counts
from lastleg.llm.aligner import Aligner
from lastleg.llm.alignment import align_documents, count_links
from lastleg.settings import BROADCAST_BYTES
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u180e\u2003▁\u3000\ufeffé日😀1.",
    "  ",
    " a",
    "the",
    "'s",
    "<s>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def files():
    return [jobs.tokenizer_file(name=name) for name in jobs.ALIGNED_TOKENIZERS]


@pytest.fixture(scope="module")
def aligner(files):
    return Aligner(Path(files[0]).read_text("utf-8"), Path(files[1]).read_bytes())


@pytest.fixture(scope="module")
def plainly(files):
    """Return a reference aligner that maps a text to its two token counts, alignment groups and links."""
    tokenizer_a = Tokenizer.from_file(files[0])
    tokenizer_b = SentencePieceProcessor(model_file=files[1])
    tokenizer_a.encode_special_tokens = True

    def get_piece_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        ids_b = tokenizer_b.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, ids_b)) != f" {text}".encode():
            return 0, 0, [], []
        encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        ids_a = encoding.ids
        offsets_a = list(accumulate(map(len, encoding.tokens), initial=0))
        offsets_b = list(
            accumulate(
                (len(get_piece_bytes(token_id)) for token_id in ids_b), initial=0
            )
        )
        links = [
            (id_a, id_b)
            for id_a, (start, end) in zip(ids_a, pairwise(offsets_a))
            for id_b in ids_b[
                bisect_right(offsets_b, start) - 1 : bisect_left(offsets_b, end)
            ]
        ]
        tokenizations = (ids_a, offsets_a), (ids_b, offsets_b)
        groups = [
            "|".join(
                ",".join(
                    map(
                        str,
                        ids[bisect_left(offsets, start) : bisect_left(offsets, end)],
                    )
                )
                for ids, offsets in tokenizations
            )
            for start, end in pairwise(sorted(set(offsets_a) & set(offsets_b)))
        ]
        return len(ids_a), len(ids_b), groups, links

    return align


def _compute_expected_alignment(reference_align, training_rows, scoring_rows):
    counts = Counter(
        link for _, text in training_rows for link in reference_align(text)[3]
    )
    max_counts = defaultdict(int)
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    rows = []
    for doc_id, text in scoring_rows:
        n_a, n_b, groups, links = reference_align(text)
        scores = sum(0 < counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        rows.append(
            (doc_id, n_a, n_b, len(groups), len(links), *scores, ";".join(groups))
        )
    return rows, [
        (id_a, id_b, count, count == max_counts[id_b])
        for (id_a, id_b), count in counts.items()
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_tokenization_matches_whole_text_tokenization(aligner, plainly, texts):
    aligned = aligner.align(pa.array(texts))
    assert aligned.groups().to_pylist() == [
        ";".join(plainly(text)[2]) for text in texts
    ]
    assert aligned.total(aligned.links()[1]).tolist() == [
        len(plainly(text)[3]) for text in texts
    ]


def test_job_scores_edge_case_rows_using_corpus_link_counts(spark, tmp_path, plainly):
    rng = random.Random(31)
    rows = [(n, generate_text(rng, 40)) for n in range(30)] + [
        (40, "lossy ▁ mark"),
        (41, " "),
        *EDGE_CASE_ROWS,
    ]
    with_conflicting_columns(make_corpus_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    reference_rows, _ = _compute_expected_alignment(plainly, rows, rows)
    result = jobs.token_alignment(spark, str(tmp_path))
    bigint_columns = [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
    ]
    assert result.dtypes == [
        *((name, "bigint") for name in bigint_columns),
        ("groups_sha256", "string"),
    ]
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in reference_rows
    ]
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)


def test_new_text_scores_match_reference_when_counts_exceed_broadcast_limit(
    spark, monkeypatch, configure, files, plainly
):
    monkeypatch.setattr(pair_counts, "_PAIRS_PER_PART", 100)
    monkeypatch.setattr(pair_counts, "_FAN_IN", 2)
    rng = random.Random(32)
    training_rows = [(n, generate_text(rng, 60)) for n in range(40)]
    scoring_rows = [
        *training_rows[:5],
        training_rows[0],
        (None, None),
        (70, "Quite unseen kalo words"),
    ]
    expected_rows, expected_pairs = _compute_expected_alignment(
        plainly, training_rows, scoring_rows
    )
    configure(BROADCAST_BYTES.key, 12 * len(expected_pairs))

    counts = count_links(make_corpus_df(spark, training_rows), *files)
    assert len(counts.pairs.shares()) > 1 and sorted(
        counts.pairs.rows().collect()
    ) == sorted(expected_pairs)
    assert to_sorted_tuples(
        align_documents(make_corpus_df(spark, scoring_rows), counts).collect()
    ) == to_sorted_tuples(expected_rows)


def test_empty_corpus_has_no_link_counts(spark, files):
    counts = count_links(make_corpus_df(spark, []), *files)
    assert align_documents(make_corpus_df(spark, []), counts).collect() == []
    assert align_documents(make_corpus_df(spark, [(1, "a")]), counts).first()[:-1] == (
        1,
        1,
        1,
        1,
        1,
        0,
        0,
    )
