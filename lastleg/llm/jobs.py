"""Jobs that run the corpus operators on a dataset directory with production settings.

The directory contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `labels.parquet` (`doc_id`,
`quality`, `toxic`) and `embeddings.parquet` (`vec_id`, `embedding`). Classifier jobs hold one fold of the documents out
of training and flag it, so their output can be evaluated directly.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, lit

from lastleg.llm import (
    alignment,
    language,
    line_dedup,
    merkle,
    mixing,
    packing,
    passages,
    pivot_search,
    quality,
    simhash,
    token_files,
    toxicity,
)
from lastleg.sources.scratch import create_scratch_folder

TOKENIZER_NAME = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_OF_DOCUMENT = 1
END_OF_STORED_DOCUMENT = 2
MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Brute-force DuckDB SQL equivalent of `nearest_vectors`.
NEAREST_VECTORS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(tokenizer_dir: str | None = None, name: str = TOKENIZER_NAME) -> str:
    """Return the path to a tokenizer file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the tiered mix, ordered by first position."""
    documents = read_documents(spark, data_dir)
    plan = mixing.plan_mix(documents, mixing.tiered_schedule(documents))
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return report.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and cluster those within Hamming distance 3."""
    return simhash.simhash_groups(read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every 20th id, flooring components to multiples of 1/64."""
    # Spark's floor returns a long. Doubles large enough to overflow it are already integral.
    quantized = "transform(embedding, x -> if(abs(x) < 1e14, double(floor(64D * x)), 64D * x)) AS embedding"
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").selectExpr(
        "vec_id", quantized
    )
    index = pivot_search.build_index(vectors, whole=True)
    return pivot_search.top_k(
        index, vectors.filter("vec_id % 20 = 0"), k=20, skip_own_id=True
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and flag scores of 0.7 or higher. A third of the labels are held out."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = toxicity.fit_toxicity(
        documents, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _verdicts(
        toxicity.score_toxicity(documents.select("doc_id", "text"), model),
        held_out,
        0.7,
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's location in the training sequences, with a checksum of its token ids."""
    return sequence_manifest(
        pack_in_file_order(read_documents(spark, data_dir), tokenizer_dir)
    )


def pack_in_file_order(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack sequences of up to 2048 tokens with the production tokenizer, preserving file order within each bucket."""
    return packing.pack_sequences(
        documents,
        tokenizer_file(tokenizer_dir),
        END_OF_DOCUMENT,
        shard=packing.file_order(documents),
    )


def sequence_manifest(sequences: DataFrame, *extra_columns: str) -> DataFrame:
    """Build a manifest of packed sequences. Each chunk fills its own sequence, so its offset is always 0."""
    checksum = crc32("ids").alias("ids_crc32")
    offset = lit(0).cast("long").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "batch",
        *extra_columns,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality and pass scores of 0.3 or higher. A fifth of the labels are held out."""
    held_out, threshold = _in_fold(0, of=5), 0.3
    labels = _read_labels(spark, data_dir, "quality").filter(~held_out)
    scored = quality.score_quality(
        read_documents(spark, data_dir), labels, pass_mark=threshold
    )
    return _verdicts(scored, held_out, threshold)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within two edits of an earlier line from each document's text."""
    return line_dedup.dedup_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = language.fit_languages(documents.filter(~held_out))
    predictions = language.identify_languages(documents.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate passages of 50 or more words, and its text with previously seen ones removed."""
    return passages.dedup_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def manifest_audit(documents: DataFrame) -> DataFrame:
    """Return each document's entry in a Merkle manifest grouped by language, and verify `received_text` against it."""
    entries = merkle.audit(
        documents, MANIFEST_COLUMNS, "lang", received={"text": "received_text"}
    )
    proof = "sha2(array_join(flatten(proof.siblings), ''), 256) AS proof_sha256"
    return entries.selectExpr(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the alignment links by corpus frequency."""
    documents = read_documents(spark, data_dir)
    counts = alignment.count_links(
        documents, *(tokenizer_file(tokenizer_dir, name) for name in ALIGNED_TOKENIZERS)
    )
    digest = "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    return alignment.align_documents(documents, counts).selectExpr(
        "* EXCEPT (groups)", digest
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to token files, read each back through the index, and return a checksum of its token ids."""
    folder = output_dir or create_scratch_folder(spark)
    tokenizer_path = tokenizer_file(tokenizer_dir)
    files = token_files.write_tokens(
        read_documents(spark, data_dir), folder, tokenizer_path, END_OF_STORED_DOCUMENT
    )
    return files.fetch(files.keys(spark)).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a row's `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", col(label_column).alias("label")
    )


def _verdicts(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
