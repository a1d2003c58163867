"""Tests for SimHash grouping against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest
import xxhash

from lastleg.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    simhash_groups,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)


def _fingerprint(text):
    words = (
        "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def _find_near_pairs(fingerprints, radius=3):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(2), []
    for _ in range(8):
        words = generate_text(rng, 400).split()
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(400)] = generate_text(rng, 1).upper()
    rng.shuffle(texts)
    return [*enumerate([*texts, "Two WORDS", "two\twords"]), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [_fingerprint(text) for _, text in rows]
    groups = _find_connected_components(fingerprints, _find_near_pairs(fingerprints))
    assert any(len(group) > 2 for group in groups.values())

    def get_min_doc_id(fp):
        return min(
            (
                n
                for (n, _), other in zip(rows, fingerprints)
                if other in groups[fp] and n is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{fp:016x}", get_min_doc_id(fp), groups[fp])
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def test_groups_match_brute_force(spark, rows, expected):
    actual = simhash_groups(
        with_conflicting_columns(make_corpus_df(spark, rows))
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(row[:3] for row in expected)


def test_keeps_only_first_row_of_each_group(spark, rows, expected):
    documents = with_conflicting_columns(make_corpus_df(spark, rows))
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    min_id_by_group = {group: (min_id,) for _, _, min_id, group in expected}
    assert to_sorted_tuples(deduped_df.select("doc_id").collect()) == to_sorted_tuples(
        min_id_by_group.values()
    )


@pytest.mark.parametrize("fixed", [0, covering_masks(3)[4]])
def test_any_three_free_bits_are_excluded_by_at_least_one_mask(fixed):
    masks = covering_masks(3, fixed)
    free_bits = [1 << pos for pos in range(64) if not fixed >> pos & 1]
    assert all(mask & fixed == fixed != mask for mask in masks)
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations(free_bits, 3)
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(3)
    fingerprints = {
        -12345 ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 4)))
        for _ in range(400)
    }
    edges = link_fingerprints(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long"),
        3,
        bucket_size=8,
    )
    expected = _find_connected_components(fingerprints, _find_near_pairs(fingerprints))
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert _find_connected_components(fingerprints, edges.collect()) == expected


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(make_corpus_df(spark, [])).collect() == []
