"""End-to-end tests that run the corpus pipeline stages in sequence."""

import random
from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from lastleg.llm.steps import checkpoint
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = "lang string, source string"


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(20)
    texts = [generate_text(rng, 3000) for _ in range(12)]
    footer = "All rights reserved by nobody at all."
    injected_rows = [
        (20, "12345 !!!"),
        (21, f"Something new here.\n{footer}"),
        (22, f"{footer[:-1]}!\nQuite another matter."),
        (23, texts[0]),
        (24, f"{texts[1]} with an ending"),
    ]
    rows = [
        (n, text, "aa", f"s{(n or 0) % 3}")
        for n, text in [*enumerate(texts), *injected_rows]
    ]
    rows += [(*row, f"own{row[0]}", None) for row in EDGE_CASE_ROWS]
    rows += [
        (25, generate_text(rng, 50), None, None),
        (26, generate_text(rng, 50, ("αλ", "φα", "βη", "τος")), None, None),
    ]
    documents = with_conflicting_columns(
        make_corpus_df(spark, rows, COLUMNS).withColumn(
            "n_chars", length("text").cast("long")
        )
    )

    results = [documents]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint(stage(spark, results[-1], "")))
    assert all(result.dtypes == documents.dtypes for result in results[:-1])
    input_rows, identified, deduplicated, distinct, mixed, packed = (
        result.collect() for result in results
    )

    def count_dropped_ids(before, after):
        return Counter(row.doc_id for row in before) - Counter(
            row.doc_id for row in after
        )

    assert count_dropped_ids(input_rows, identified) == Counter(
        [20, 26, 900, 901, 902, None]
    )
    assert count_dropped_ids(identified, deduplicated) == Counter([23, 905])
    assert [(row.text, row.n_chars) for row in deduplicated if row.doc_id == 22] == [
        ("Quite another matter.", 21)
    ]
    assert count_dropped_ids(deduplicated, distinct) == Counter([24])
    assert set(mixed) <= set(distinct) and max(Counter(mixed).values()) == 3
    assert Counter(row.doc_id for row in packed if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_corpus_df(spark, [], f"{COLUMNS}, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
