"""Tests for Merkle manifests against reference trees built level by level in pure Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from lastleg.llm import jobs, merkle
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    to_sorted_tuples,
    with_conflicting_columns,
)

COLUMNS = "lang string, source string, n_chars long"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _hash_leaf(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return _digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def _build_tree(nodes, fanout):
    """Return the root hash and each leaf's proof: its position and siblings at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf, proof in enumerate(proofs):
            group_index, position = divmod(leaf // leaves_per_node, fanout)
            proof.append(
                (
                    position,
                    groups[group_index][:position]
                    + groups[group_index][position + 1 :],
                )
            )
        nodes, leaves_per_node = [
            _digest(*group) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def _generate_expected_entries(rows, fanout):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0], _hash_leaf(*row))):
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    subtrees = [
        _build_tree([_hash_leaf(*row) for row in groups[name]], fanout)
        for name in names
    ]
    root, subroot_proofs = _build_tree([subroot for subroot, _ in subtrees], fanout)
    for name, (subroot, proofs), subroot_proof in zip(names, subtrees, subroot_proofs):
        for row, proof in zip(groups[name], proofs):
            yield row, subroot, root, proof + subroot_proof


def _rows(sizes):
    languages = [name for name, size in sizes.items() for _ in range(size)]
    rows = [
        ((n * 7919) % 10007 - 20_000, f"Text {n}", name, "web", n)
        for n, name in enumerate(languages)
    ]
    return rows + [(*row, None, None, None) for row in EDGE_CASE_ROWS]


def test_audit_flags_exactly_the_modified_texts(spark):
    rows = _rows(
        {"en": 513, "de": 64, "": 1, "\uffff": 8, "😀": 9, "Z": 65, "a": 2, "é": 1}
    )
    documents = with_conflicting_columns(
        make_corpus_df(spark, rows, COLUMNS)
    ).withColumn("tree", lit(1))
    # Simulate modifications to some of the received texts.
    received = documents.withColumn(
        "received_text", expr("if(doc_id % 4 = 0, upper(text), text)")
    )

    expected = []
    for (doc_id, text, *metadata), subroot, root, proof in _generate_expected_entries(
        rows, 8
    ):
        node_hash = _hash_leaf(
            doc_id,
            text.upper() if text and doc_id is not None and doc_id % 4 == 0 else text,
            *metadata,
        )
        for position, siblings in proof:
            node_hash = _digest(*siblings[:position], node_hash, *siblings[position:])
        proof_hash = _digest(
            *(sibling for _, siblings in proof for sibling in siblings)
        )
        expected.append(
            (
                doc_id,
                _hash_leaf(doc_id, text, *metadata),
                subroot,
                root,
                proof_hash,
                node_hash,
                node_hash == root,
            )
        )
    audited = jobs.manifest_audit(received)
    assert audited.columns == [
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "proof_sha256",
        "folded_root",
        "verified",
    ]
    assert to_sorted_tuples(audited.collect()) == to_sorted_tuples(expected)
    assert {row[-1] for row in expected} == {True, False}


def test_builds_proofs_across_levels_and_range_partitions_without_join(
    spark, monkeypatch, configure, explain
):
    monkeypatch.setattr(merkle, "_BLOCK_LEAVES", 4)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = _rows({"en": 37, "de": 16, "fr": 1, "it": 4, "pt": 5})
    manifest = merkle.build_manifest(
        make_corpus_df(spark, rows, COLUMNS), jobs.MANIFEST_COLUMNS, "lang", fanout=2
    )
    actual = [
        (row.leaf, row.subroot, manifest.root, list(map(tuple, row.proof)))
        for row in manifest.entries.collect()
    ]
    assert sorted(actual) == sorted(
        (_hash_leaf(*row), *rest) for row, *rest in _generate_expected_entries(rows, 2)
    )
    assert "Join" not in explain(manifest.entries)


@pytest.mark.parametrize("rows", [[], [(1, "alone", "en", None, 5)]])
def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, rows):
    manifest = merkle.build_manifest(
        make_corpus_df(spark, rows, COLUMNS), jobs.MANIFEST_COLUMNS, "lang"
    )
    assert manifest.root == (_hash_leaf(*rows[0]) if rows else None)
    assert manifest.entries.select("subroot", "proof").collect() == [
        (manifest.root, [])
    ] * len(rows)


def test_verifies_copy_using_only_stored_entries_and_root(spark, tmp_path):
    def make_df(rows):
        return spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
            "*", "'en' AS lang", "0 AS leaf"
        )

    intact = [(1, "long " * 50_000), (2, "twice"), (2, "twice"), (None, ""), (7, "g")]
    columns = ["doc_id", "text"]
    source_manifest = merkle.build_manifest(
        make_df([*intact, (3, None), (4, "d"), (5, "e")]), columns, "lang"
    )
    # Simulate a tampered manifest entry and a corrupted copy.
    source_manifest.entries.withColumn(
        "proof", expr("if(doc_id = 7, array(), proof)")
    ).write.parquet(f"{tmp_path}/entries")
    manifest = merkle.Manifest(
        source_manifest.root, spark.read.parquet(f"{tmp_path}/entries")
    )
    copy_df = make_df([*intact, (3, ""), (5, "e"), (5, "e"), (6, "f")])
    assert {
        row.doc_id: tuple(row)[1:]
        for row in merkle.verify_copy(copy_df, manifest, columns).collect()
    } == {
        None: (1, 1, 1, "intact"),
        1: (1, 1, 1, "intact"),
        2: (2, 2, 2, "intact"),
        3: (1, 1, 0, "changed"),
        4: (1, 0, 0, "missing"),
        5: (1, 2, 1, "changed"),
        6: (0, 1, 0, "unlisted"),
        7: (1, 1, 0, "unproven"),
    }
    assert merkle.verify_copy(
        make_df([]), merkle.Manifest(None, manifest.entries.limit(0)), columns
    ).isEmpty()
