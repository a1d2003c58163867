"""Tests for exact token file round trips against the tokenizer, and for the perfect hash used by the index."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from lastleg.llm import jobs, perfect_hash
from lastleg.llm.token_files import TokenFiles, write_tokens
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    return lambda text, end_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 17, 50_000])
def test_perfect_hash_assigns_unique_slot_to_each_key(size):
    keys = np.arange(size) * 2**32 - 5
    seeds, key_indices = perfect_hash.build_perfect_hash(keys)
    slots = perfect_hash.compute_slots(
        keys, seeds[perfect_hash.buckets(keys, size)], size
    )
    assert (
        key_indices[slots].tolist() == list(range(size))
        and seeds.nbytes <= 2 * size + 2
    )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.build_perfect_hash(np.array([3, 4, 3]))


@pytest.mark.parametrize(("end_id", "id_type"), [(49_407, "<u2"), (70_000, "<u4")])
def test_rows_round_trip_by_key_and_are_stored_in_order(
    spark, tmp_path, configure, encode, end_id, id_type
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", id_type == "<u4")
    rng = random.Random(30)
    rows = [
        (n * 37 % 401 - 50, generate_text(rng, rng.randint(0, 90))) for n in range(400)
    ] + EDGE_CASE_ROWS
    documents = with_conflicting_columns(make_corpus_df(spark, rows))
    files = write_tokens(
        documents,
        f"{tmp_path}/my tokens",
        jobs.tokenizer_file(),
        end_id,
        shard_tokens=4000,
    )

    fetched = sorted(
        files.fetch(files.keys(spark)).collect(), key=lambda row: row.start
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in fetched]
    doc_ids = [row.doc_id for row in fetched]
    assert to_sorted_tuples(zip(doc_ids, ids)) == to_sorted_tuples(
        (n, encode(text, end_id)) for n, text in rows
    )
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.start for row in fetched] + [files.tokens] == list(
        accumulate(map(len, ids), initial=0)
    )

    shards = sorted(
        tmp_path.glob("*/shards/kind=ids/*/part-*"),
        key=lambda file: int(file.parent.name[6:]),
    )
    stored_ids = np.concatenate([np.fromfile(file, id_type) for file in shards])
    assert (
        len(shards) > 8
        and files.parts > 1
        and stored_ids.tolist() == [token for doc_tokens in ids for token in doc_tokens]
    )

    reopened = TokenFiles.open(f"{tmp_path}/my tokens")
    assert [reopened.get(row.doc_id, row.copy).tolist() for row in fetched] == ids
    with pytest.raises(KeyError):
        reopened.get(905, copy=2)
    lookup_keys = spark.range(345, 1000).toDF("doc_id")
    assert sorted(row.doc_id for row in files.fetch(lookup_keys).collect()) == sorted(
        {n for n in doc_ids[:-2] if n >= 345}
    )

    # Simulate a corrupted shard.
    shards[0].write_bytes(b"\xff" + shards[0].read_bytes()[1:])
    with pytest.raises(OSError, match="damaged"):
        reopened.get(doc_ids[0])


def test_job_reports_offsets_lengths_and_checksums(spark, small_dir, encode):
    texts = sorted(
        jobs.read_documents(spark, small_dir).select("doc_id", "text").collect()
    )
    ids = [np.array(encode(text, 2), "<u4") for _, text in texts]
    offsets = accumulate(map(len, ids), initial=0)
    result = jobs.stored_tokens(spark, small_dir)
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    expected = [
        (n, offset, len(doc_tokens), zlib.crc32(doc_tokens))
        for (n, _), offset, doc_tokens in zip(texts, offsets, ids)
    ]
    assert sorted(result.collect()) == expected


def test_empty_input_writes_no_documents_and_overwrite_is_rejected(spark, tmp_path):
    files = write_tokens(
        make_corpus_df(spark, []), str(tmp_path), jobs.tokenizer_file(), 2
    )
    assert (
        files.documents,
        files.tokens,
        files.fetch(spark.range(3).toDF("doc_id")).count(),
    ) == (0, 0, 0)
    with pytest.raises(FileExistsError):
        write_tokens(make_corpus_df(spark, []), str(tmp_path), jobs.tokenizer_file(), 2)
