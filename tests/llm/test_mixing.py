"""Tests for source mixing against hand-computed targets and numerical integration of the schedule."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from lastleg.llm.mixing import plan_mix, tiered_schedule, training_order
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    to_sorted_tuples,
    with_conflicting_columns,
)


def _make_schedule_df(spark, **weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # With 1,000 words at weights 1, 2, 3, 1, source b is capped at 30. Its excess pushes source a over its
    # cap of 360, leaving 305 for each of the other two.
    sizes = {"Z": 500, "a": 120, "b": 10, None: 370}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    documents = make_corpus_df(
        spark,
        [(n, f"{n} " * 10, source) for n, source in enumerate(sources)],
        "source string",
    )
    plan = plan_mix(documents, tiered_schedule(documents)).collect()

    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx({"Z": 305, "a": 360, "b": 30, None: 305})
    assert {row.source: row.source_size for row in plan} == sizes
    for source, target in targets.items():
        sampled_words = [row.taken for row in plan if row.source == source]
        assert abs(sum(sampled_words) - target) <= 5
        assert (
            max(sampled_words) <= 30 and max(sampled_words) - min(sampled_words) <= 10
        )
    repartitioned_plan = plan_mix(
        documents.repartition(5), tiered_schedule(documents)
    ).collect()
    assert to_sorted_tuples(repartitioned_plan) == to_sorted_tuples(plan)


@pytest.mark.parametrize("seed", [3, 4])
def test_targets_match_iterative_redistribution_for_random_sources(spark, seed):
    rng = random.Random(seed)
    sizes = {
        name: round(rng.lognormvariate(3, 2))
        for name in [*sorted(f"s{n}" for n in range(25)), None]
    }
    weights = {name: 1 + index % 3 for index, name in enumerate(sizes)}
    targets, excess = dict.fromkeys(sizes, Fraction(0)), Fraction(sum(sizes.values()))
    while excess:
        uncapped_sources = [name for name in sizes if targets[name] < 3 * sizes[name]]
        for name in uncapped_sources:
            targets[name] += (
                excess * weights[name] / sum(map(weights.get, uncapped_sources))
            )
        excess = sum(max(targets[name] - 3 * sizes[name], 0) for name in sizes)
        targets = {name: min(targets[name], 3 * sizes[name]) for name in sizes}

    documents = make_corpus_df(
        spark,
        [(n, "x " * size, name) for n, (name, size) in enumerate(sizes.items())],
        "source string",
    )
    plan = plan_mix(documents, tiered_schedule(documents)).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(
        {name: float(n) for name, n in targets.items()}
    )


def test_source_totals_stay_near_target_with_long_documents(spark):
    rng = random.Random(2)
    sizes = [400, 500, 900, *(rng.randint(1, 30) for _ in range(60))]
    rows = [
        (n, "x " * size, f"s{source}")
        for source in range(12)
        for n, size in enumerate(sizes)
    ]
    schedule = _make_schedule_df(
        spark, **{f"s{source}": [1.0 + source] for source in range(12)}
    )
    plan = plan_mix(make_corpus_df(spark, rows, "source string"), schedule).collect()

    for source, target in {row.source: row.target for row in plan}.items():
        source_rows = [row for row in plan if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 15
        assert {len(row.positions) - target // sum(sizes) for row in source_rows} <= {
            0,
            1,
        }


def test_training_order_follows_each_integrated_schedule(spark):
    rng = random.Random(1)
    weights = {"fading": [4.0, 0.0], "late": [0.0, 0.0, 1.0, 5.0], "steady": [1.0]}
    rows = [
        (n, "x " * rng.randint(1, 9), rng.choice([*weights, "unlisted"]))
        for n in range(1200)
    ]
    documents = make_corpus_df(spark, rows, "source string")
    plan = plan_mix(documents, _make_schedule_df(spark, **weights))
    ordered_rows = training_order(documents, plan).collect()

    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert {row.source for row in ordered_rows} == set(weights)
    midpoints = (np.arange(10_000) + 0.5) / 10_000
    curves = {
        name: np.interp(midpoints, np.linspace(0, 1, len(knots)), knots)
        for name, knots in weights.items()
    }
    words_per_area = sum(len(text.split()) for _, text, _ in rows) / sum(
        curve.sum() for curve in curves.values()
    )
    for source, curve in curves.items():
        for progress in (0.1, 0.3, 0.5, 0.8, 1.0):
            words_seen = sum(
                len(row.text.split())
                for row in ordered_rows
                if row.source == source and row.position <= progress
            )
            assert words_seen == pytest.approx(
                curve[midpoints < progress].sum() * words_per_area, abs=5
            )


def test_edge_case_rows_are_planned_once_and_ordered_as_planned(spark):
    rows = [(*row, source) for row in EDGE_CASE_ROWS for source in (None, "s")] + [
        (1, None, "wordless")
    ]
    documents = with_conflicting_columns(make_corpus_df(spark, rows, "source string"))
    plan = plan_mix(documents, tiered_schedule(documents), budget=3.0)
    plan_rows = plan.collect()

    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows]
    assert to_sorted_tuples(
        (row.doc_id, row["size"], row.taken) for row in plan_rows
    ) == to_sorted_tuples((doc_id, size, 3 * size) for doc_id, size in sizes)
    ordered_df = training_order(documents, plan, position_as=None)
    assert ordered_df.columns == documents.columns
    assert Counter(
        map(tuple, ordered_df.select("doc_id", "position").collect())
    ) == Counter([(doc_id, "mine") for doc_id, size in sizes if size] * 3)


def test_empty_input_returns_empty_plan(spark):
    documents = make_corpus_df(spark, [], "source string")
    assert plan_mix(documents, tiered_schedule(documents)).collect() == []
