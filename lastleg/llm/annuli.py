"""Top-k inner product search within one block of a pivot-distance index, with upper bounds for pruning."""

import math
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

# Integer scores that need more than 63 bits are clamped to these limits, preserving their rank against other scores.
LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1

_VECTORS_PER_ANNULUS = 256
# Upper bounds are padded by this fraction of their squared norms to allow for rounding error in the distances.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Hits:
    """Query indices, point ids and scores of the top matches, plus the number of pairs scored."""

    askers: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    pairs_scored: int


def search_annuli(
    queries: np.ndarray,
    thresholds: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    pivot: np.ndarray,
    excluded: np.ndarray,
    k: int,
) -> Hits:
    """Return each query's top k non-excluded points that meet its score threshold. Scores use the thresholds' dtype.

    Points must be sorted by distance from the pivot. Each query visits the annuli in descending order of upper bound,
    raising its threshold as it finds matches, and stops at the first annulus whose bound is below the threshold.
    """
    starts = np.arange(0, len(points), _VECTORS_PER_ANNULUS)
    radii = pivot_distances(points, pivot[None])[:, 0]
    query_sq_norms = squared_norms(queries)
    point_sq_norms = squared_norms(points)
    inner = np.minimum.reduceat(radii, starts)
    outer = np.maximum.reduceat(radii, starts)
    query_radii = pivot_distances(queries, pivot[None])
    upper_bounds = inner_product_upper_bound(
        query_sq_norms[:, None],
        query_radii,
        inner,
        outer,
        np.maximum.reduceat(point_sq_norms, starts),
    )
    score_fn = (
        _integer_inner_products
        if thresholds.dtype.kind == "i"
        else _float_inner_products
    )

    thresholds = thresholds.copy()
    all_query_indices = np.arange(len(queries))
    pairs_scored = 0
    top_k = all_query_indices[:0], ids[:0], thresholds[:0]
    for next_annulus in np.argsort(-upper_bounds, axis=1).T:
        active = upper_bounds[all_query_indices, next_annulus] >= np.where(
            thresholds == LOWEST, -math.inf, thresholds
        )
        if not active.any():
            break
        hits = [top_k]
        for annulus in np.unique(next_annulus[active]):
            query_indices = np.flatnonzero(active & (next_annulus == annulus))
            point_slice = slice(starts[annulus], starts[annulus] + _VECTORS_PER_ANNULUS)
            scores = score_fn(queries[query_indices], points[point_slice])
            rows, cols = np.nonzero(
                (scores >= thresholds[query_indices, None])
                & ~excluded[query_indices, point_slice]
            )
            hits.append(
                (query_indices[rows], ids[point_slice][cols], scores[rows, cols])
            )
            pairs_scored += scores.size
        query_indices, hit_ids, scores = (np.concatenate(part) for part in zip(*hits))
        order = np.lexsort((hit_ids, -scores, query_indices))
        rank = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        thresholds[query_indices[order[rank == k - 1]]] = scores[order[rank == k - 1]]
        top_k = tuple(
            part[order[rank < k]] for part in (query_indices, hit_ids, scores)
        )
    return Hits(*top_k, pairs_scored)


def inner_product_upper_bound(
    query_sq_norm: ArrayLike,
    query_radius: ArrayLike,
    inner: ArrayLike,
    outer: ArrayLike,
    max_sq_norm: ArrayLike,
) -> np.ndarray:
    """Bound a query's inner product with any vector in an annulus whose squared norm is at most `max_sq_norm`.

    Radii are measured from the pivot. If the norms overflow, the bound is infinite and nothing is pruned.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        min_dist = np.maximum(np.maximum(inner - query_radius, query_radius - outer), 0)
        bound = np.minimum(
            (query_sq_norm + max_sq_norm - min_dist**2) / 2,
            np.sqrt(query_sq_norm) * np.sqrt(max_sq_norm),
        )
        return np.nan_to_num(
            bound + _TOLERANCE * (query_sq_norm + max_sq_norm + query_radius**2),
            nan=math.inf,
            posinf=math.inf,
        )


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points, dtype=float)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.stack([squared_norms(points - pivot) for pivot in pivots], axis=1)
    )


def _float_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        return np.nan_to_num(
            queries @ points.T, nan=math.inf, posinf=math.inf, neginf=-math.inf
        )


def _integer_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 (fast, exact up to 2**53), falling back to Python ints for large norms."""
    with np.errstate(over="ignore", invalid="ignore"):
        scores = (
            queries.astype(float, copy=False) @ points.astype(float, copy=False).T
        ).astype(np.int64)
    large_queries, large_points = (
        np.flatnonzero(squared_norms(vectors) >= 2**52) for vectors in (queries, points)
    )
    to_python_ints = np.frompyfunc(int, 1, 1)
    for rows, cols in (
        (large_queries, np.arange(len(points))),
        (np.arange(len(queries)), large_points),
    ):
        if len(rows) and len(cols):
            exact = to_python_ints(queries[rows]) @ to_python_ints(points[cols]).T
            scores[np.ix_(rows, cols)] = exact.clip(LOWEST, HIGHEST)
    return scores
