"""Shared schema conventions and helpers for document tables.

A document has an integer `doc_id` and a `text`, both nullable. Operators join back to documents on a composite key
derived from both, so different texts with the same id stay distinct. Documents are ordered by id, nulls last.
Input columns are passed through in a single struct to avoid name collisions with intermediate columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, to_json, xxhash64

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = ["id", "digest"]

_MAX_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def key_columns(*extra_keys: Column) -> list[Column]:
    """Return the non-null `DOCUMENT_KEY` columns. Any `extra_keys` are included in the digest."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID_SENTINEL)).alias("id"),
        xxhash64(col("text").cast("string"), *extra_keys).alias("digest"),
    ]


def deduplicate_by_key(documents: DataFrame, *extra_keys: Column) -> DataFrame:
    """Keep one row per `DOCUMENT_KEY`, packed in the `row` struct. Joining on the key needs no further shuffle.

    Ties are broken deterministically by keeping the row whose non-text columns sort first when serialised as JSON.
    """
    keyed = documents.select(*key_columns(*extra_keys), struct("*").alias("row"))
    keyed = keyed.withColumn("others", to_json(col("row").dropFields("text")))
    return keyed.groupBy(*DOCUMENT_KEY).agg(min_by("row", "others").alias("row"))


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct. Each of `columns` replaces the field of the same name, or is appended if new."""
    fields = [
        columns.pop(name.lower(), col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *fields, *(column.alias(name) for name, column in columns.items())
    )


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to `max_rows` rows of `doc_id` and `label` (0 or 1).

    Rows with nulls are dropped. Conflicting labels for a document resolve to 1.
    """
    valid = labels.select(
        "doc_id", (col("label").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    return (
        valid.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
