"""Exact top-k inner product search over a pivot-distance index.

See Jagadish et al., "iDistance" (2005). Vectors are keyed and sorted by their nearest pivot and their distance from it.
By the triangle inequality, the distance between a query and a vector is at least the difference between their distances
from the pivot, which gives an upper bound on the scores in an annulus. Each query first searches its home shell, the
one that contains it. The k-th score there is a lower bound (`floor`), and the query then searches only the shells, and
the annuli within them, whose upper bound is at least that score.

The sorted vectors are partitioned into equal-sized tiles, and a shell is the set of one pivot's vectors in one tile. A
query is shuffled once to each tile it needs, regardless of how many shells it searches there. A tile with more queries
than vectors is replicated across several salt values (`lane`), so each task gets a balanced number of queries and
vectors even when the bounds prune nothing.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number, xxhash64

from lastleg.llm.annuli import (
    HIGHEST,
    LOWEST,
    inner_product_upper_bound,
    pivot_distances,
    search_annuli,
    squared_norms,
)
from lastleg.llm.batches import iter_group_slices
from lastleg.llm.steps import checkpoint, with_prefix_sum
from lastleg.operators.joins import broadcast_if_small

_BLOCK_SCHEMA = "tile long, pivot long, inner double, outer double, square double, ids binary, points binary"
_TILE_COMPONENTS = 2**23
_BLOCK_VECTORS = 2048
_BLOCK_QUERIES = 1024
_K_MEANS_ITERATIONS = 8
_SAMPLES_PER_PIVOT = 32
# Above this many tiles, consecutive tiles share their shells. This bounds the size of the broadcast shell list.
_MOST_ZONES = 2**16


@dataclass(frozen=True)
class PivotIndex:
    """An index of vectors sorted by nearest pivot and distance from it.

    `blocks` holds the sorted vectors. `shells` holds the `zone`, `pivot`, and `inner` and `outer` radii of each shell.
    A zone consists of `zone_tiles` tiles of `tile_vectors` vectors each.
    """

    pivots: np.ndarray
    shells: dict[str, np.ndarray]
    blocks: DataFrame
    tile_vectors: int
    zone_tiles: int
    number_type: str
    score_type: str


def build_index(
    vectors: DataFrame,
    pivots: int | None = None,
    sample_size: int = 2**16,
    whole: bool = False,
) -> PivotIndex:
    """Index rows of `vec_id` and `embedding`, using k-means centroids of at most `sample_size` rows as pivots.

    The number of pivots defaults to a quarter of the square root of the row count, limited by the sample size. Integer
    vectors are scored exactly, as are floating-point vectors declared integer-valued with `whole`, regardless of
    magnitude. Others are scored in double precision. Short vectors are zero-padded. Rows with a null id, a null vector,
    or a null or non-finite component are dropped. For duplicate ids, the lexicographically smallest vector is kept.
    Other columns are ignored, and empty input gives an index that returns no results.
    """
    number_type = _infer_element_type(vectors)
    spark_context = vectors.sparkSession.sparkContext
    valid_vectors = checkpoint(_get_valid_vectors(vectors, number_type))
    num_vectors, dim = valid_vectors.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    pivots = pivots or max(
        1, min(math.isqrt(num_vectors) // 4, sample_size // _SAMPLES_PER_PIVOT)
    )
    sample = (
        valid_vectors.orderBy(xxhash64("id"))
        .limit(min(sample_size, pivots * _SAMPLES_PER_PIVOT))
        .toArrow()
    )
    centroids = _k_means(
        _to_matrix(sample["vector"].combine_chunks(), dim).astype(float), pivots
    )
    broadcast_pivots = spark_context.broadcast(centroids)

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block for batch in batches for block in _split_batch(batch, _BLOCK_VECTORS)
        ):
            points = _to_matrix(block["vector"], dim).astype(float)
            nearest = _nearest_pivots(points, broadcast_pivots.value)
            keys = {
                "pivot": nearest,
                "distance": np.sqrt(
                    squared_norms(points - broadcast_pivots.value[nearest])
                ),
            }
            yield pa.record_batch(
                {"id": block["id"], "vector": block["vector"], **keys}
            )

    def pack_block(group: pa.Table) -> pa.Table:
        block = group.sort_by("place").combine_chunks().to_batches()[0]
        points = _to_matrix(block["vector"], dim)
        bounds = {
            "inner": block["distance"][:1],
            "outer": block["distance"][-1:],
            "square": [squared_norms(points).max()],
        }
        payload = {
            "ids": [block["id"].to_numpy().tobytes()],
            "points": [points.tobytes()],
        }
        return pa.table(
            {
                "tile": block["tile"][:1],
                "pivot": block["pivot"][:1],
                **bounds,
                **payload,
            }
        )

    keyed_vectors = checkpoint(
        valid_vectors.mapInArrow(
            assign_pivots,
            f"{valid_vectors.schema.toDDL()}, pivot long, distance double",
        )
    )
    tile_vectors = math.ceil(
        min(
            _TILE_COMPONENTS / dim,
            max(num_vectors / spark_context.defaultParallelism, _BLOCK_VECTORS),
        )
    )
    blocks = checkpoint(
        with_prefix_sum(keyed_vectors, ["pivot", "distance", "id"], lit(1), "place")
        .selectExpr(
            "*",
            f"place div {tile_vectors} AS tile",
            f"place % {tile_vectors} div {_BLOCK_VECTORS} AS block",
        )
        .groupBy("tile", "pivot", "block")
        .applyInArrow(pack_block, _BLOCK_SCHEMA)
    )
    zone_tiles = max(1, math.ceil(num_vectors / tile_vectors / _MOST_ZONES))
    bounds = (
        F.min("inner").alias("inner"),
        F.max("outer").alias("outer"),
        F.max("square").alias("square"),
    )
    shell_table = (
        blocks.groupBy(expr(f"tile div {zone_tiles} AS zone"), "pivot")
        .agg(*bounds)
        .toArrow()
    )
    shell_table = shell_table.sort_by([("zone", "ascending"), ("pivot", "ascending")])
    shells = {name: shell_table[name].to_numpy() for name in shell_table.column_names}
    return PivotIndex(
        centroids,
        shells,
        blocks,
        tile_vectors,
        zone_tiles,
        number_type,
        "long" if whole else number_type,
    )


def top_k(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    pairs_scored: Accumulator | None = None,
) -> DataFrame:
    """Return up to k highest inner products per query as `query_id`, one-based `rank`, `vec_id` and `score`.

    Queries have the same columns and numeric kind (integer or floating-point) as the indexed rows, and invalid rows are
    dropped by the same rules. Ties are broken by ascending `vec_id`. With `skip_own_id`, the vector with the query's id
    is excluded. An overflow fails the job only if it affects a returned score. `pairs_scored` counts the query-vector
    pairs scored after pruning.
    """
    if _infer_element_type(queries) != index.number_type:
        raise ValueError(
            "queries and indexed vectors must both be whole-numbered, or neither"
        )
    valid_queries = checkpoint(_get_valid_vectors(queries, index.number_type))
    num_partitions = math.ceil(valid_queries.count() / _BLOCK_QUERIES) or 1

    def search_shells(queries_with_floors: DataFrame, home: bool) -> DataFrame:
        return _search_tiles(
            index,
            _route_queries(
                index, queries_with_floors.repartition(num_partitions), home
            ),
            k,
            skip_own_id,
            pairs_scored,
        )

    home_hits = checkpoint(
        _keep_top_hits(
            search_shells(
                valid_queries.withColumn("floor", lit(None).cast(index.score_type)),
                home=True,
            ),
            k,
        )
    )
    floors = home_hits.filter(f"rank = {k} AND score != {LOWEST}").selectExpr(
        "query_id AS id", "score AS floor"
    )
    top_hits = _keep_top_hits(
        search_shells(valid_queries.join(floors, "id", "left"), home=False).unionByName(
            home_hits.drop("rank")
        ),
        k,
    )
    score_limit = HIGHEST if index.score_type == "long" else "double('inf')"
    overflow_error = "raise_error(concat('the score of vector ', vec_id, ' for query ', query_id, ' overflows'))"
    return top_hits.selectExpr(
        "query_id",
        "rank",
        "vec_id",
        f"if(abs(score) < {score_limit}, score, {overflow_error}) AS score",
    )


def _infer_element_type(vectors: DataFrame) -> str:
    integer_array_types = [
        f"array<{name}>" for name in ("tinyint", "smallint", "int", "bigint")
    ]
    return (
        "long"
        if vectors.schema["embedding"].dataType.simpleString() in integer_array_types
        else "double"
    )


def _get_valid_vectors(vectors: DataFrame, number_type: str) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS array<{number_type}>) AS vector"
    )
    valid_rows = rows.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    return valid_rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _keep_top_hits(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top k hits per query. Spark applies the limit within each task before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _route_queries(index: PivotIndex, queries: DataFrame, home: bool) -> DataFrame:
    """Batch queries by `tile`, with its shells' `pivots` and a `visits` mask of the shells each query searches."""
    broadcast_metadata = queries.sparkSession.sparkContext.broadcast(
        (index.pivots, index.shells)
    )
    dim = index.pivots.shape[1]
    min_score = LOWEST if index.score_type == "long" else -math.inf

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, shells = broadcast_metadata.value
        for block in (
            block
            for batch in batches
            for block in _split_batch(batch, _BLOCK_QUERIES)
            if len(pivots)
        ):
            ids = block["id"].to_numpy()
            query_vectors = _to_matrix(block["vector"], dim)
            floors = block["floor"]
            columns = {
                "query_ids": ids,
                "queries": query_vectors,
                "floors": floors.fill_null(min_score).to_numpy(),
            }
            float_floors = (
                floors.cast(pa.float64(), safe=False).fill_null(-math.inf).to_numpy()
            )
            for zone, zone_pivots, search_mask in _find_target_zones(
                query_vectors, float_floors, pivots, shells, home
            ):
                if (is_routed := search_mask.any(axis=1)).any():
                    payload = {
                        name: [column[is_routed].tobytes()]
                        for name, column in (columns | {"visits": search_mask}).items()
                    }
                    yield pa.record_batch(
                        {
                            "zone": [zone],
                            "size": [is_routed.sum()],
                            "pivots": [zone_pivots],
                            **payload,
                        }
                    )

    schema = "zone long, size long, pivots array<long>, query_ids binary, queries binary, floors binary, visits binary"
    tile_expr = f"explode(sequence(zone * {index.zone_tiles}, (zone + 1) * {index.zone_tiles} - 1)) AS tile"
    return checkpoint(queries.mapInArrow(route, schema)).selectExpr(
        "* EXCEPT (zone)", tile_expr
    )


def _search_tiles(
    index: PivotIndex,
    query_batches: DataFrame,
    k: int,
    skip_own_id: bool,
    pairs_scored: Accumulator | None,
) -> DataFrame:
    broadcast_pivots = query_batches.sparkSession.sparkContext.broadcast(index.pivots)
    dim = index.pivots.shape[1]
    element_dtype, score_dtype = (
        np.int64 if name == "long" else np.float64
        for name in (index.number_type, index.score_type)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            row_batch.to_pylist()[0]
            for batch in batches
            for row_batch in _split_batch(batch, 1)
        ):
            search_mask = np.frombuffer(row["visits"], bool).reshape(row["size"], -1)[
                :, row["pivots"].index(row["pivot"])
            ]
            if not search_mask.any():
                continue
            points, query_vectors = (
                np.frombuffer(row[name], element_dtype).reshape(-1, dim)
                for name in ("points", "queries")
            )
            ids = np.frombuffer(row["ids"], np.int64)
            query_ids = np.frombuffer(row["query_ids"], np.int64)[search_mask]
            is_excluded = (query_ids[:, None] == ids) & skip_own_id
            floors = np.frombuffer(row["floors"], score_dtype)[search_mask]
            hits = search_annuli(
                query_vectors[search_mask],
                floors,
                points,
                ids,
                broadcast_pivots.value[row["pivot"]],
                is_excluded,
                k,
            )
            if pairs_scored:
                pairs_scored.add(hits.pairs_scored)
            yield pa.record_batch(
                {
                    "query_id": query_ids[hits.askers],
                    "vec_id": hits.ids,
                    "score": hits.scores,
                }
            )

    salt_counts = broadcast_if_small(
        query_batches.groupBy("tile").agg(
            expr(f"ceil(sum(size) / {index.tile_vectors}) AS lanes")
        )
    )
    salted_queries = query_batches.join(salt_counts, "tile").selectExpr(
        "* EXCEPT (lanes)", "pmod(xxhash64(query_ids), lanes) AS lane"
    )
    salted_blocks = index.blocks.join(salt_counts, "tile")
    salted_blocks = salted_blocks.selectExpr(
        "tile", "pivot", "ids", "points", "explode(sequence(0L, lanes - 1)) AS lane"
    )
    # A sort-merge join buffers each key's right-side rows in memory, so put the size-bounded tiles on the right.
    candidate_pairs = salted_queries.join(
        salted_blocks.hint("merge"), ["tile", "lane"]
    ).filter("array_contains(pivots, pivot)")
    return candidate_pairs.mapInArrow(
        search, f"query_id long, vec_id long, score {index.score_type}"
    )


def _find_target_zones(
    queries: np.ndarray,
    floors: np.ndarray,
    pivots: np.ndarray,
    shells: dict[str, np.ndarray],
    home: bool,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each zone, its shells' pivots, and a mask of the shells each query searches.

    With `home`, select only the query's home shell. Otherwise, select all other shells that survive pruning.
    """
    distances = pivot_distances(queries, pivots)
    query_squared_norms = squared_norms(queries)[:, None]
    nonempty_pivots = np.unique(shells["pivot"])
    nearest = nonempty_pivots[distances[:, nonempty_pivots].argmin(axis=1), None]
    is_assigned = np.zeros((len(queries), 1), bool)
    is_outermost = np.diff(shells["pivot"], append=-1) != 0
    for zone_slice in iter_group_slices(shells["zone"]):
        zone_pivots, inner, outer, max_squared_norms = (
            shells[name][zone_slice] for name in ("pivot", "inner", "outer", "square")
        )
        is_home_shell = (
            ~is_assigned
            & (nearest == zone_pivots)
            & (is_outermost[zone_slice] | (distances[:, zone_pivots] <= outer))
        )
        is_assigned |= is_home_shell.any(axis=1, keepdims=True)
        is_candidate = (
            inner_product_upper_bound(
                query_squared_norms,
                distances[:, zone_pivots],
                inner,
                outer,
                max_squared_norms,
            )
            >= floors[:, None]
        )
        yield shells["zone"][zone_slice.start], zone_pivots, (
            is_home_shell if home else ~is_home_shell & is_candidate
        )


def _k_means(sample: np.ndarray, count: int) -> np.ndarray:
    # Any point is a valid pivot, so clip the sample to keep squared norms finite.
    sample = sample.clip(-(2.0**200), 2.0**200)
    centroids = np.unique(sample[:count], axis=0)
    for _ in range(_K_MEANS_ITERATIONS if len(sample) else 0):
        nearest = _nearest_pivots(sample, centroids)
        centroids = np.stack(
            [
                sample[nearest == cluster_id].mean(axis=0)
                for cluster_id in np.unique(nearest)
            ]
        )
    return centroids


def _nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return (squared_norms(pivots) - 2 * points @ pivots.T).argmin(axis=1)


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each to `dim` components.

    Query components beyond the longest indexed vector do not contribute to the score.
    """
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]


def _split_batch(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for start in range(0, len(batch), rows))
