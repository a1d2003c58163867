"""Tests for top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from lastleg.llm import jobs, pivot_search
from lastleg.llm.annuli import LOWEST, search_annuli
from lastleg.llm.pivot_search import build_index, top_k


def _make_vectors_df(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def _brute_force(vectors, query_ids, k):
    hits = []
    for query in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query], v)), n)
            for n, v in vectors.items()
            if n != query
        ]
        hits += [
            (query, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize("tile_vectors", [600, 30])
def test_top_k_is_exact_with_clusters_ties_and_many_duplicates(
    spark, monkeypatch, tile_vectors
):
    monkeypatch.setattr(pivot_search, "_BLOCK_VECTORS", 300)
    monkeypatch.setattr(pivot_search, "_TILE_COMPONENTS", tile_vectors * 6)
    monkeypatch.setattr(pivot_search, "_BLOCK_QUERIES", 40)
    monkeypatch.setattr(pivot_search, "_MOST_ZONES", 20)
    rng = np.random.default_rng(4)
    centres = rng.integers(-60, 60, (12, 6))
    points = centres[rng.integers(12, size=3000)] + rng.integers(-3, 4, (3000, 6))
    points[::3], points[20], points[40] = points[0], 0, points[40] * 10**7
    vectors = dict(enumerate(points.tolist()))
    df = _make_vectors_df(spark, vectors.items())
    actual = top_k(build_index(df), df.filter("vec_id % 20 = 0"), 7, skip_own_id=True)
    assert sorted(map(tuple, actual.collect())) == _brute_force(
        vectors, range(0, 3000, 20), 7
    )


def test_bounds_prune_most_pairs_of_clustered_vectors(spark):
    rng = np.random.default_rng(5)
    points = np.repeat(np.eye(16), 60, axis=0) + rng.normal(0, 0.02, (960, 16))
    df = _make_vectors_df(spark, enumerate(points.tolist()), "double")
    expected_scores = np.sort(points[::40] @ points.T)[:, :-6:-1]
    pairs_scored = spark.sparkContext.accumulator(0)
    index = build_index(df, pivots=32)
    actual = sorted(
        top_k(
            index, df.filter("vec_id % 40 = 0"), 5, pairs_scored=pairs_scored
        ).collect()
    )
    assert 0 < pairs_scored.value < 0.25 * 24 * 960
    assert [row.score for row in actual] == pytest.approx(expected_scores.ravel())


def test_early_termination_between_annuli_preserves_exact_results():
    rng = np.random.default_rng(6)
    points = rng.integers(-40, 40, (2000, 2))
    pivot = np.array([35.0, 35.0])
    points = points[np.argsort(np.linalg.norm(points - pivot, axis=1))]
    ids, queries = rng.permutation(2000), points[::50]
    hits = search_annuli(
        queries, np.full(40, LOWEST), points, ids, pivot, np.zeros((40, 2000), bool), 9
    )
    for i, query in enumerate(queries):
        assert (
            hits.ids[hits.askers == i].tolist()
            == ids[np.lexsort((ids, -(points @ query)))][:9].tolist()
        )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_vectors = {
        0: [0.5, -0.26],
        20: [0.01, 1.0],
        1: [0.5],
        2: [],
        3: [-0.001, 2.0],
        6: [1e8, 0.0],
    }
    invalid_rows = [
        (40, None),
        (60, [1.0, None]),
        (4, [math.nan, 1.0]),
        (5, [math.inf]),
        (None, [1.0]),
    ]
    df = _make_vectors_df(
        spark, [*valid_vectors.items(), *invalid_rows, (3, valid_vectors[3])], "float"
    )
    df.selectExpr("*", "1 AS id", "2 AS score", "3 AS pivot").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    quantized = {
        n: [math.floor(64 * x) for x in vector] for n, vector in valid_vectors.items()
    }
    assert sorted(
        map(tuple, jobs.nearest_vectors(spark, str(tmp_path)).collect())
    ) == _brute_force(quantized, [0, 20], 20)


def test_accepts_any_magnitude_and_raises_only_if_returned_score_overflows(spark):
    huge = 2**100
    vectors = {
        0: [1, 1],
        1: [2**61 + 2**10, 1],
        2: [huge, -huge],
        3: [-huge, 0],
        4: [2, 3],
        5: [-(2**600), 1],
        6: [-1],
    }
    df = _make_vectors_df(
        spark,
        [(n, list(map(float, vector))) for n, vector in vectors.items()],
        "double",
    )
    index = build_index(df, whole=True)
    query = df.filter("vec_id = 0")
    assert sorted(
        map(tuple, top_k(index, query, 4, skip_own_id=True).collect())
    ) == _brute_force(vectors, [0], 4)
    with pytest.raises(SparkRuntimeException, match="vector 3 for query 0 overflows"):
        top_k(index, query, 5, skip_own_id=True).collect()


def test_pivot_count_grows_with_vector_count(spark):
    grid = spark.range(40_000).selectExpr(
        "id AS vec_id", "array(id % 200, id div 200) AS embedding"
    )
    assert [
        len(build_index(grid.filter(f"vec_id < {count}")).pivots)
        for count in (400, 40_000)
    ] == [5, 50]


def test_empty_index_returns_no_results(spark):
    assert (
        top_k(
            build_index(_make_vectors_df(spark, [])),
            _make_vectors_df(spark, [(1, [2, 3])]),
            3,
        ).collect()
        == []
    )
