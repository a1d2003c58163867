"""Connected components.

Each task first finds the components within its own block of edges. Large-star and small-star iterations then
merge them across blocks; see Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
iteration count is logarithmic in the length of the longest path, and the edge list never grows.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, lit, pmod, when, xxhash64

from lastleg.operators.joins import join_lookup
from lastleg.settings import BLOCK_LINKS
from lastleg.sources.scratch import iterate, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the undirected edges (`a`, `b`) with its `root`, the smallest node in its component."""
    links = materialize(
        _connect_within_blocks(materialize(edges.filter(F.col("a") != F.col("b"))))
    )
    if not _is_forest_of_stars(links):
        links = iterate(
            links,
            lambda df: _small_star(materialize(_large_star(df))),
            until=_is_forest_of_stars,
        )
    roots = links.select(F.col("other").alias("node"), "other").distinct()
    return links.unionByName(roots).withColumnRenamed("other", "root")


def _connect_within_blocks(edges: DataFrame) -> DataFrame:
    """Hash-partition edges into blocks and link each `node` to `other`, the smallest node in its local component."""

    def find_local_components(block: pa.Table) -> pa.Table:
        node_ids = (
            pa.chunked_array([*block["a"].chunks, *block["b"].chunks]).unique().sort()
        )
        endpoints = np.stack(
            [pc.index_in(block[col], node_ids).to_numpy() for col in "ab"]
        )
        roots = np.arange(len(node_ids))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        return pa.table({"node": node_ids, "other": node_ids.take(roots)}).filter(
            roots != np.arange(len(node_ids))
        )

    num_blocks = max(1, math.ceil(edges.count() / BLOCK_LINKS.get(edges.sparkSession)))
    blocks = edges.withColumn(
        "block", pmod(xxhash64("a", "b"), lit(num_blocks))
    ).groupBy("block")
    node_type = edges.schema["a"].dataType.simpleString()
    return blocks.applyInArrow(
        find_local_components, f"node {node_type}, other {node_type}"
    ).distinct()


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    return links.unionByName(
        links.select(F.col("other").alias("node"), F.col("node").alias("other"))
    )


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    min_neighbours = links.groupBy("node").agg(
        least(F.min("other"), "node").alias("least")
    )
    return join_lookup(links, min_neighbours, ["node"])


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrise_edges(links)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    source_node = when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(links)
        .select(source_node.alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrise_edges(links)
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("other").alias("least"))
    )
    return degrees.filter(
        (F.col("links") > 1) & (F.col("least") < F.col("node"))
    ).isEmpty()
