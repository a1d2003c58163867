"""PageRank by power iteration, with one join and one aggregation per iteration regardless of graph size.

Links are partitioned and sorted by source once. Each iteration shuffles only the ranks, after map-side aggregation,
and leaves them partitioned for the next. Every few iterations the ranks are checkpointed to truncate the lineage and
tested for convergence. They are then extrapolated to cancel the slowest-decaying error term; see Haveliwala et al.,
"Computing PageRank using Power Extrapolation" (2003).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, try_divide

from lastleg.operators.joins import join_lookup
from lastleg.settings import BLOCK_LINKS
from lastleg.sources.scratch import iterate, materialize

# Divisible by every cycle length up to four, so error terms from those cycles are back in phase at each checkpoint.
_ITERATIONS_PER_CHECKPOINT = 12
# Extrapolating with a higher residual ratio (slower decay) could amplify other error terms.
_MAX_RESIDUAL_RATIO = 0.25


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return `weight_out`, `weight_in` and `rank` for each `node` in an edge list (`source`, `target`, `weight`).

    The ranks sum to 1. Iteration stops when no rank's relative change exceeds `tolerance`. Dangling nodes (those
    without outgoing edges) distribute their rank uniformly. That only scales the solution, so it is omitted from the
    iteration and accounted for by normalising at the end.
    """
    if not 0 < damping < 1:
        raise ValueError(f"the damping must lie between 0 and 1, not {damping}")
    edges = materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, weight_out, weight_in)"
    )
    nodes = materialize(
        endpoints.groupBy("node")
        .sum("weight_out", "weight_in")
        .toDF(*endpoints.columns)
    )
    transitions = join_lookup(
        edges, nodes.selectExpr("node AS source", "weight_out"), ["source"]
    ).select(
        col("source").alias("node"),
        "target",
        (damping * col("weight") / col("weight_out")).alias("share"),
    )
    # Zero-weight self-loops keep every node in the aggregation and carry its previous ranks forward.
    links = transitions.union(nodes.selectExpr("node", "node", "0D"))
    ranks = materialize(
        _converged_ranks(links, edges.count(), damping, tolerance), edges.sparkSession
    )
    normalised_rank = col("rank") / ranks.agg(F.sum("rank")).scalar()
    return nodes.join(ranks.select("node", normalised_rank.alias("rank")), "node")


def _converged_ranks(
    links: DataFrame, link_count: int, damping: float, tolerance: float
) -> DataFrame:
    # Every iteration has the same plan and partitioning, so adaptive execution would only add replanning overhead.
    session = links.sparkSession.newSession()
    num_partitions = math.ceil(link_count / BLOCK_LINKS.get(links.sparkSession))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(
        "spark.sql.shuffle.partitions",
        max(num_partitions, session.sparkContext.defaultParallelism),
    )
    links = (
        materialize(links, session)
        .repartition("node")
        .sortWithinPartitions("node")
        .persist()
    )
    residual_ratio = 0.0

    def run_iterations(previous_ranks: DataFrame) -> DataFrame:
        extrapolated_rank = (col("rank") - residual_ratio * col("start")) / (
            1 - residual_ratio
        )
        ranks = previous_ranks.select(
            "node",
            *(extrapolated_rank.alias(name) for name in ("rank", "before", "start")),
        )
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            rank_history = (
                expr(f"max(if(node = target, {name}, NULL))")
                for name in ("rank", "before", "start")
            )
            contributions = links.join(ranks.hint("merge"), "node").groupBy("target")
            ranks = contributions.agg(
                expr("1 + sum(share * rank)"), *rank_history
            ).toDF("node", "rank", "before", "earlier", "start")
        return ranks

    def has_converged(ranks: DataFrame) -> bool:
        nonlocal residual_ratio
        delta, previous_delta = F.abs(col("rank") - col("before")), F.abs(
            col("before") - col("earlier")
        )
        unconverged_count, decay_rate = ranks.agg(
            count_if(delta > tolerance * col("rank")),
            try_divide(F.sum(delta), F.sum(previous_delta)),
        ).first()
        can_extrapolate = damping**_ITERATIONS_PER_CHECKPOINT <= _MAX_RESIDUAL_RATIO
        residual_ratio = (
            min(decay_rate or 0, damping) ** _ITERATIONS_PER_CHECKPOINT
            if can_extrapolate
            else 0.0
        )
        return not unconverged_count

    try:
        initial_ranks = (
            links.select("node")
            .distinct()
            .withColumns({"rank": lit(1.0), "start": lit(1.0)})
        )
        return iterate(initial_ranks, run_iterations, until=has_converged).select(
            "node", "rank"
        )
    finally:
        links.unpersist()
