"""Test weighted MinHash collision rates against exact generalised Jaccard similarity."""

import hashlib
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, collect_list

from lastleg.llm import fingerprints
from lastleg.llm.fingerprints import (
    signature_to_hex,
    signature_similarity,
    compute_signatures,
)
from lastleg.llm.revisions import compare_revisions
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    # The texts in each of the first two pairs share a vocabulary and differ only in term frequencies.
    pairs = [
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a a b c c c", "a a a b c c"),
        ("a b c", "b c d d"),
        ("a b", "c"),
    ]
    rows = [
        (trial, " ".join(f"{word}{trial}" for word in text.split()), pair_id, side)
        for pair_id, pair in enumerate(pairs)
        for side, text in enumerate(pair)
        for trial in range(300)
    ]
    signatures = compute_signatures(
        make_corpus_df(spark, rows, "pair int, side int"),
        carry=["doc_id", "pair", "side"],
    )
    signature_pairs = signatures.groupBy("doc_id", "pair").agg(
        collect_list("signature").alias("two")
    )
    rates = dict(
        signature_pairs.groupBy("pair")
        .agg(avg(signature_similarity(col("two")[0], col("two")[1])))
        .collect()
    )
    for pair_id, pair in enumerate(pairs):
        left, right = (Counter(text.split()) for text in pair)
        assert rates[pair_id] == pytest.approx(
            (left & right).total() / (left | right).total(), abs=0.02
        )


def test_candidate_pruning_does_not_change_signatures(spark, monkeypatch):
    rng = random.Random(21)
    documents = make_corpus_df(
        spark, [(n, generate_text(rng, rng.randint(1, 2000))) for n in range(200)]
    )
    with_pruning = sorted(compute_signatures(documents, samples=4).collect())
    monkeypatch.setattr(fingerprints, "_HOPELESS", math.inf)
    assert sorted(compute_signatures(documents, samples=4).collect()) == with_pruning


def test_signatures_handle_edge_cases_and_ignore_word_order_and_case(spark):
    words = [f"word{n % 40}" for n in range(100)]
    shuffled = "\n".join(random.Random(11).sample(words, 100)).upper()
    documents = with_conflicting_columns(
        make_corpus_df(spark, [(1, " ".join(words)), (2, shuffled), *EDGE_CASE_ROWS])
    )
    rows = (
        compute_signatures(documents, samples=4)
        .select("doc_id", signature_to_hex(col("signature")))
        .collect()
    )
    signatures = dict(rows)

    assert len(rows) == 2 + len(set(EDGE_CASE_ROWS))
    assert signatures[1] == signatures[2] != signatures[904]
    assert signatures[900] == signatures[901] == signatures[902] == "0" * 32
    assert {len(signature) for _, signature in rows} == {32}
    assert compute_signatures(make_corpus_df(spark, []), samples=4).collect() == []


def test_compares_each_document_with_its_revision_and_next_document(spark):
    first, second = (
        " ".join(f"{stem}{n}" for n in range(300)) for stem in ("wörd😀", "term")
    )
    rows = [
        (-5, first, f"{first} {second}"),
        (3, second, second),
        (4, None, None),
        (9, "", "new"),
        (None, first, ""),
    ]
    documents = with_conflicting_columns(
        make_corpus_df(spark, rows[::-1] + rows[:1], "edited_text string")
    )
    result = compare_revisions(documents)
    rows_by_id = {row.doc_id: row for row in result.collect()}

    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,n_chars:bigint,edited_sha256:string,fingerprint:string,edited_fingerprint:string,"
        "near_edited:double,near_next:double>"
    )
    for doc_id, text, edited in rows:
        assert rows_by_id[doc_id][1:3] == (
            len(text or ""),
            hashlib.sha256((edited or "").encode()).hexdigest(),
        )
    assert [rows_by_id[doc_id].near_edited for doc_id, *_ in rows] == [
        pytest.approx(0.5, abs=0.25),
        1,
        1,
        0,
        0,
    ]
    assert [rows_by_id[doc_id].near_next for doc_id, *_ in rows] == [0, 0, 1, 0, 1]
    assert (
        result.count() == len(rows)
        and compare_revisions(documents.filter("false")).collect() == []
    )
