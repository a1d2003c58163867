"""Community detection on a weighted graph, optimising modularity until no single move improves it.

Nodes are partitioned into districts that each hold whole communities. Modularity is a sum over communities, so
districts are optimised in parallel, each by the Louvain method in one task. Spark then finds cross-district
moves and applies those that do not conflict. The two steps repeat until convergence.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, desc, explode, row_number, when

from lastleg.sources.scratch import materialize

# Minimum gain for a move, in units of edge weight. Prevents rounding errors from moving nodes indefinitely.
_MIN_GAIN = 1e-6


def improve_communities(
    nodes: DataFrame, edges: DataFrame, resolution: float
) -> DataFrame:
    """Return the nodes with optimised communities, each labelled by its smallest node ID.

    `nodes` has `node`, `degree`, `community` and a numeric `district`. `edges` has `node`, `other` and `weight`,
    with each edge in both directions. A higher `resolution` gives smaller communities. Modularity never falls
    below that of the input, and isolated nodes become singleton communities.
    """
    nodes = materialize(nodes.select("node", "degree", "community", "district"))
    nodes, isolated = nodes.where("degree > 0"), nodes.where("degree = 0").withColumn(
        "community", F.col("node")
    )
    # Two nodes gain by sharing a community if their edge weight exceeds this times the product of their degrees.
    null_model_scale = resolution / (nodes.agg(F.sum("degree")).first()[0] or 1)
    while True:
        internal = _join_endpoints(edges, nodes).where(
            F.col("district") == F.col("other_district")
        )
        districts = nodes.groupBy("district").cogroup(
            internal.select(
                "other_district", F.col("node").alias("one"), "other", "weight"
            ).groupBy("other_district")
        )
        nodes = materialize(
            districts.applyInPandas(_make_louvain_udf(null_model_scale), nodes.schema)
        )
        moves = materialize(_cross_district_moves(nodes, edges, null_model_scale))
        if moves.isEmpty():
            return nodes.unionByName(isolated)
        updates = {
            name: coalesce(f"other_{name}", name) for name in ("community", "district")
        }
        nodes = materialize(
            nodes.join(moves, "node", "left").withColumns(updates).select(nodes.columns)
        )


def _join_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    other_nodes = nodes.toDF(
        *("other" if name == "node" else f"other_{name}" for name in nodes.columns)
    )
    return edges.join(nodes, "node").join(other_nodes, "other")


def _cross_district_moves(
    nodes: DataFrame, edges: DataFrame, null_model_scale: float
) -> DataFrame:
    """Return cross-district moves that improve modularity. No two share a community, so their gains are additive."""
    nodes_with_volume = nodes.withColumn(
        "volume", F.sum("degree").over(Window.partitionBy("community"))
    )
    weights = (
        _join_endpoints(edges, nodes_with_volume)
        .groupBy(
            *nodes_with_volume.columns,
            "other_community",
            "other_district",
            "other_volume",
        )
        .agg(F.sum("weight").alias("weight"))
    )
    is_same_community = F.col("community") == F.col("other_community")
    internal_weight = F.sum(when(is_same_community, F.col("weight")).otherwise(0)).over(
        Window.partitionBy("node")
    )
    volume_delta = F.col("other_volume") - F.col("volume") + F.col("degree")
    gain_window = Window.partitionBy("touched").orderBy(
        desc("gain"), "node", "other_community"
    )
    return (
        weights.withColumn(
            "gain",
            F.col("weight")
            - internal_weight
            - null_model_scale * F.col("degree") * volume_delta,
        )
        .where(
            (F.col("gain") > _MIN_GAIN) & (F.col("district") != F.col("other_district"))
        )
        .withColumn("touched", explode(array("community", "other_community")))
        .withColumn("place", row_number().over(gain_window))
        .groupBy("node", "other_community", "other_district")
        .agg(F.max("place").alias("place"))
        .where(F.col("place") == 1)
    )


def _make_louvain_udf(
    null_model_scale: float, min_gain: float = _MIN_GAIN
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Build the per-district Louvain UDF. Closures are serialised by value, so executors do not need this package."""

    def run_local_moves(modularity_matrix: np.ndarray, labels: np.ndarray) -> bool:
        """Move each node in turn to its best label, possibly an unused one, in place. Return whether any moved."""
        has_moved, converged = False, False
        np.fill_diagonal(modularity_matrix, 0)
        while not converged:
            converged = True
            for node, row in enumerate(modularity_matrix):
                scores = np.bincount(labels, weights=row, minlength=len(labels))
                if scores.max() - scores[labels[node]] > min_gain:
                    labels[node] = scores.argmax()
                    has_moved, converged = True, False
        return has_moved

    def run_louvain(nodes: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("node", ignore_index=True)
        degrees = nodes["degree"].to_numpy(float)
        modularity_matrix = -null_model_scale * np.outer(degrees, degrees)
        modularity_matrix[
            tuple(nodes["node"].searchsorted(edges[col]) for col in ("one", "other"))
        ] += edges["weight"]
        labels = pd.factorize(nodes["community"])[0]
        while True:
            run_local_moves(modularity_matrix, labels)
            labels = pd.factorize(labels)[0]
            membership = np.eye(labels.max() + 1)[labels]
            merged_labels = np.arange(labels.max() + 1)
            if not run_local_moves(
                membership.T @ modularity_matrix @ membership, merged_labels
            ):
                return nodes.assign(
                    community=nodes["node"].groupby(labels).transform("min")
                )
            labels = merged_labels[labels]

    return run_louvain
