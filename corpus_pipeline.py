"""Build training sequences from raw documents: language identification, deduplication, source mixing and packing.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. Every stage except the last
preserves its input columns. Nulls, empty texts and duplicate rows are handled as documented by each operator, and
empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lastleg.llm import jobs, language, line_dedup, mixing, simhash
from lastleg.llm.steps import run_and_checkpoint


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the `lang` labels and drop documents with no letters or no likely language.

    If no document has a `lang` label, there is no training data and only documents with no letters are dropped.
    """
    return language.keep_languages(docs, language.fit_languages(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each set of exact or near-duplicate lines, drop emptied documents and recompute `n_chars`."""
    deduped = line_dedup.dedup_lines(docs, drop_emptied=True, count_as=None)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of 3-word shingles, Hamming distance at most 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero to three times by the tiered mixing schedule."""
    return mixing.training_order(
        docs, mixing.plan_mix(docs, mixing.tiered_schedule(docs)), position_as=None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token `ids` into sequences of power-of-two lengths, preserving training order within each bucket."""
    return jobs.sequence_manifest(jobs.pack_in_file_order(docs), "ids")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, writing each result to the shared checkpoint directory."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = run_and_checkpoint(spark, lambda: stage(spark, docs, sf_dir))
    return docs
