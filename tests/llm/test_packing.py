"""Round-trip tests checking that sequence packing exactly preserves the tokenizer's output."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lastleg.llm import jobs, tokens
from lastleg.llm.packing import (
    decompose_lengths,
    file_order,
    pack_sequences,
    write_buckets,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_NAME, "byte_bpe_50k.json"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return tokenizer, tokens.Encoder(tokenizer.to_str())


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n\t\x1c\x85'sΣ́a1!")),
        min_size=1,
    )
)
def test_encoder_matches_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_cache_respects_memory_limit_and_works_when_full(monkeypatch):
    monkeypatch.setattr(tokens, "_SLOTS", 64)
    cache_misses = []

    def reverse(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word[::-1] for word in words.to_pylist()], pa.binary())

    cache = tokens.WordCache(reverse, most_bytes=500)
    cache.get(pa.array([b"common"]))
    for start in range(0, 300, 5):
        words = [
            b"",
            *(b"word%d" % number for number in range(start, start + 10)),
            b"common",
        ]
        assert cache.get(pa.array(words)).to_pylist() == [word[::-1] for word in words]
    assert cache.nbytes <= 500 and cache_misses.count(b"common") == 1


def test_decomposes_lengths_into_powers_of_two():
    doc_indices, lengths = decompose_lengths(np.array([4096 + 1024 + 5, 2048]), 2048)
    assert list(zip(doc_indices, lengths)) == [
        (0, 2048),
        (0, 2048),
        (0, 1024),
        (0, 4),
        (0, 1),
        (1, 2048),
    ]


def test_packs_every_token_into_exactly_one_sequence(spark):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    rows = [
        (n, generate_text(rng, rng.randint(1, 200))) for n in range(40)
    ] + EDGE_CASE_ROWS
    documents = with_conflicting_columns(make_corpus_df(spark, rows))
    packed = pack_sequences(
        documents, jobs.tokenizer_file(), end_id=1, max_length=128, batch_tokens=256
    )
    packed = sorted(packed.collect())

    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(ids):
            length = min(128, 2 ** ((len(ids) - start).bit_length() - 1))
            expected.append(
                (doc_id, start, length, len(ids), ids[start : start + length])
            )
            start += length
    actual = [
        (
            r.doc_id,
            r.start,
            r.length,
            r.doc_tokens,
            np.frombuffer(r.ids, "<u4").tolist(),
        )
        for r in packed
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert [row.sequence_id for row in packed] == list(range(len(packed)))
    assert [row.length for row in packed] == sorted(
        (row.length for row in packed), reverse=True
    )
    buckets = defaultdict(list)
    for row in packed:
        buckets[row.length].append(row.batch)
    assert all(
        batches == [n * length // 256 for n in range(len(batches))]
        for length, batches in buckets.items()
    )


def test_buckets_preserve_order_of_sorted_files(spark, tmp_path):
    # Later files are larger and Spark scans the largest first, so scan order differs from file order.
    rows = [(n, generate_text(random.Random(n), 1 + n)) for n in range(120)]
    make_corpus_df(spark, rows).repartitionByRange(12, "doc_id").sortWithinPartitions(
        "doc_id"
    ).write.parquet(f"{tmp_path}/in")
    documents = spark.read.parquet(f"{tmp_path}/in")
    write_buckets(
        pack_sequences(
            documents, jobs.tokenizer_file(), 1, shard=file_order(documents)
        ),
        f"{tmp_path}/out",
    )
    doc_ids = [
        row.doc_id
        for row in spark.read.parquet(f"{tmp_path}/out/length=2")
        .orderBy("sequence_id")
        .collect()
    ]
    assert len(doc_ids) > 30 and doc_ids == sorted(doc_ids)


def test_empty_input_returns_no_sequences(spark):
    assert jobs.pack_in_file_order(make_corpus_df(spark, [])).collect() == []
