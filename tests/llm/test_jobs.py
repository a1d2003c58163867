"""Test jobs with production settings against reference SQL or a held-out split."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when
from tokenizers import Tokenizer

from lastleg.llm import jobs
from lastleg.llm.simhash import simhash
from tests.compare import assert_same_rows, connect


def _held_out_accuracy(predictions, labels, prediction_column, label_column):
    is_correct = (col(prediction_column) == col(label_column)).cast("int")
    return (
        predictions.filter("held_out")
        .join(labels, "doc_id")
        .agg(avg(is_correct))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, job, label
):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    predictions = spark.createDataFrame(job(spark, medium_dir).toArrow())
    assert _held_out_accuracy(predictions, labels, "predicted", label) >= 0.95

    flipped = when(col("held_out"), 1 - col(label)).otherwise(col(label))
    labels.join(predictions, "doc_id").select(
        "doc_id", flipped.alias(label)
    ).write.parquet(f"{tmp_path}/labels.parquet")
    documents = jobs.read_documents(spark, medium_dir).select("doc_id", "text")
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(job(spark, str(tmp_path)).collect()) == sorted(predictions.collect())


def test_predicts_held_out_languages(spark, medium_dir):
    predictions = jobs.document_languages(spark, medium_dir)
    assert (
        _held_out_accuracy(
            predictions, jobs.read_documents(spark, medium_dir), "lang_pred", "lang"
        )
        >= 0.98
    )


def test_nearest_vectors_match_reference_sql(spark, medium_dir):
    with connect(medium_dir) as conn:
        expected = conn.sql(jobs.NEAREST_VECTORS_SQL).fetchall()
    assert_same_rows(jobs.nearest_vectors(spark, medium_dir).collect(), expected)


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {
        row.doc_id: row.text or ""
        for row in jobs.read_documents(spark, small_dir).collect()
    }


def _check_schema_and_collect(result, schema_prefix):
    assert result.schema.simpleString().startswith(f"struct<{schema_prefix}")
    return result.collect()


def test_curriculum_mix_reports_sizes_targets_and_sampled_word_counts(
    spark, small_dir, texts
):
    schema_prefix = (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint"
    )
    rows = _check_schema_and_collect(
        jobs.curriculum_mix(spark, small_dir), schema_prefix
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (doc_id, len(text.encode().split())) for doc_id, text in texts.items()
    )
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)


def test_near_duplicate_groups_use_min_doc_id_as_component_id(spark, small_dir, texts):
    schema_prefix = "doc_id:bigint,fingerprint:string,component_id:bigint"
    rows = _check_schema_and_collect(
        jobs.near_duplicate_groups(spark, small_dir), schema_prefix
    )
    expected = [
        (doc_id, f"{simhash(text.encode(), 3) % 2**64:016x}")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        near_duplicates = [
            other
            for other in rows
            if (int(row[1], 16) ^ int(other[1], 16)).bit_count() <= 3
        ]
        assert all(
            other.component_id == row.component_id <= other.doc_id
            for other in near_duplicates
        )


def test_sequence_manifest_has_checksum_and_offset_for_each_chunk(
    spark, small_dir, texts
):
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    rows = _check_schema_and_collect(
        jobs.packed_sequences(spark, small_dir),
        ",".join(f"{name}:bigint" for name in columns),
    )
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    tokens_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in texts.items()
    }
    assert sorted(row.sequence_id for row in rows) == list(range(len(rows)))
    assert sum(row.length for row in rows) == sum(map(len, tokens_by_doc.values()))
    for row in rows:
        token_ids = tokens_by_doc[row.doc_id]
        assert (row.ids_crc32, row.doc_tokens, row.offset) == (
            zlib.crc32(token_ids[row.start :][: row.length]),
            len(token_ids),
            0,
        )


def test_line_and_passage_deduplication_report_removed_counts(spark, small_dir, texts):
    line_rows = _check_schema_and_collect(
        jobs.deduplicated_lines(spark, small_dir),
        "doc_id:bigint,text:string,removed_lines:int",
    )
    remaining_lines = [
        line
        for row in line_rows
        for line in (row.text or "").split("\n")
        if line.strip()
    ]
    assert sorted(row.doc_id for row in line_rows) == sorted(texts) and len(
        remaining_lines
    ) == len(set(remaining_lines))
    assert all(
        (row.removed_lines == 0) == ((row.text or "") == texts[row.doc_id])
        for row in line_rows
    )

    passage_rows = _check_schema_and_collect(
        jobs.deduplicated_passages(spark, small_dir),
        "doc_id:bigint,text:string,repeats",
    )
    word_counts = {
        row.doc_id: len((row.text or "").encode().split()) + row.removed_words
        for row in passage_rows
    }
    assert word_counts == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    assert any(row.removed_lines for row in line_rows) and any(
        row.removed_words for row in passage_rows
    )
