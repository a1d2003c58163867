"""Estimate the similarity of documents to their revisions from fingerprints, using only built-in Spark functions.

A similarity score is hard to interpret alone, so the similarity to an unrelated text is reported as a baseline. The
baseline is the next document by ascending `doc_id` (nulls last), wrapping around from the last to the first.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from lastleg.llm.documents import DOCUMENT_KEY, key_columns, text_or_empty
from lastleg.llm.fingerprints import (
    signature_to_hex,
    signature_similarity,
    compute_signatures,
)
from lastleg.llm.steps import checkpoint, with_prefix_sum


def select_keyed_texts(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `DOCUMENT_KEY`, `doc_id`, `text` and any extra columns, replacing null text with an empty string."""
    return documents.select(
        "doc_id", text_or_empty().alias("text"), *extra_columns
    ).select(*key_columns(), "*")


def with_previous_row(df: DataFrame) -> DataFrame:
    """Add the preceding row in key order as the struct `previous`. The first row wraps around to the last.

    The input must be materialised and unique on `DOCUMENT_KEY`.
    """
    indexed = checkpoint(with_prefix_sum(df, DOCUMENT_KEY, lit(1), "_place"))
    next_index_expr = f"(_place + 1) % {max(indexed.count(), 1)} AS _place"
    previous_rows = indexed.select(
        expr(next_index_expr), struct(*df.columns).alias("previous")
    )
    return indexed.join(previous_rows, "_place").drop("_place")


def compare_revisions(documents: DataFrame, samples: int = 32) -> DataFrame:
    """Fingerprint each full `text` and its `edited_text`, and estimate their similarity.

    Each output row has `doc_id`, the original text's `n_chars`, `edited_sha256`, both fingerprints, and the original's
    similarity from 0 to 1 to its revision (`near_edited`) and to the next document (`near_next`). Null text is treated
    as empty. Rows with the same id and text are deduplicated, keeping the edit with the smallest digest. Other columns
    are ignored regardless of name, and empty input gives empty output.
    """
    keyed_texts = select_keyed_texts(documents, "edited_text")
    versions = keyed_texts.selectExpr(
        *DOCUMENT_KEY,
        "doc_id",
        "posexplode(array(text, nvl(edited_text, ''))) AS (version, text)",
    )
    metadata_exprs = (
        "bigint(length(text)) AS n_chars",
        "if(version = 1, sha2(text, 256), '') AS sha",
    )
    versions_with_metadata = versions.selectExpr("*", *metadata_exprs)
    signatures = checkpoint(
        compute_signatures(
            versions_with_metadata,
            samples,
            carry=[*DOCUMENT_KEY, "doc_id", "version", "n_chars", "sha"],
        )
    )

    originals = signatures.filter("version = 0")
    edits = (
        signatures.filter("version = 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(expr("min(struct(sha, signature)) AS edit"))
    )
    adjacent_keys = with_previous_row(originals.select(*DOCUMENT_KEY))
    next_signatures = originals.join(adjacent_keys, DOCUMENT_KEY).selectExpr(
        "previous.*", "signature AS next"
    )
    signature = col("signature")
    edited_signature = col("edit.signature")
    return (
        originals.join(edits, DOCUMENT_KEY)
        .join(next_signatures, DOCUMENT_KEY)
        .select(
            "doc_id",
            "n_chars",
            col("edit.sha").alias("edited_sha256"),
            signature_to_hex(signature).alias("fingerprint"),
            signature_to_hex(edited_signature).alias("edited_fingerprint"),
            signature_similarity(signature, edited_signature).alias("near_edited"),
            signature_similarity(signature, col("next")).alias("near_next"),
        )
    )
