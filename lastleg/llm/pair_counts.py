"""Corpus-wide counts of token id pairs, stored in dense vectors indexed by a minimal perfect hash.

Distinct pairs are partitioned by their second id, and each partition's hash is built in a task. Every task then adds
its partial counts into dense vectors, checking each pair against the key in its slot, and the vectors are summed by
tree aggregation. Frequent pairs cause no skew, since a pair takes only one vector entry per task.

Partitions are broadcast for lookups, as many at a time as fit the broadcast limit. Usually all of them fit at once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lastleg.llm import perfect_hash
from lastleg.llm.aligner import ID_BITS
from lastleg.llm.batches import offsets
from lastleg.llm.steps import checkpoint, run_and_checkpoint
from lastleg.settings import BROADCAST_BYTES

_PAIRS_PER_PART = 2**14
_FAN_IN = 16
_VECTOR_DTYPES = {
    "seeds": perfect_hash.SEED_TYPE,
    "pairs": np.int64,
    "counts": np.int64,
    "is_best": np.bool_,
}
_BYTES_PER_PAIR = 19

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class PairCounts:
    """Partitioned pair counts: one row of `vectors` per non-empty `part`, and the pairs per partition in `sizes`."""

    vectors: DataFrame
    sizes: np.ndarray

    def rows(self) -> DataFrame:
        """Return each (`a_id`, `b_id`) pair with its `count`. `is_best` flags the highest count for each `b_id`."""

        def unpack_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                _, pairs, counts, is_best = (
                    np.frombuffer(row[name], dtype)
                    for name, dtype in _VECTOR_DTYPES.items()
                )
                b_ids, a_ids = np.divmod(pairs, 2**ID_BITS)
                yield pa.record_batch(
                    {"a_id": a_ids, "b_id": b_ids, "count": counts, "is_best": is_best}
                )

        return self.vectors.mapInArrow(
            unpack_vectors, "a_id long, b_id long, count long, is_best boolean"
        )

    def shares(self) -> list[range]:
        """Split the partitions into contiguous ranges within the broadcast limit. A single partition may exceed it."""
        max_pairs = BROADCAST_BYTES.get(self.vectors.sparkSession) // _BYTES_PER_PAIR
        bounds, ranges = offsets(self.sizes), [range(0)]
        while (start := ranges[-1].stop) < len(self.sizes):
            ranges.append(
                range(
                    start,
                    max(
                        start + 1,
                        np.searchsorted(bounds, bounds[start] + max_pairs, "right") - 1,
                    ),
                )
            )
        return ranges[1:]

    def broadcast(self, partitions: range) -> Broadcast:
        """Broadcast the concatenated `Arrays` of the given partitions, with `sizes` set to 0 for all others."""
        table = (
            self.vectors.filter(col("part").between(partitions[0], partitions[-1]))
            .toArrow()
            .sort_by("part")
        )
        dtypes = {
            name: dtype
            for name, dtype in _VECTOR_DTYPES.items()
            if name in table.column_names
        }
        arrays = {
            name: np.frombuffer(b"".join(table[name].to_pylist()), dtype)
            for name, dtype in dtypes.items()
        }
        sizes = np.where(np.isin(np.arange(len(self.sizes)), partitions), self.sizes, 0)
        return self.vectors.sparkSession.sparkContext.broadcast(
            arrays | {"sizes": sizes}
        )


def count_pairs(partial_counts: DataFrame) -> PairCounts:
    """Sum `n` by `pair` over a materialized DataFrame of partial counts."""
    spark = partial_counts.sparkSession
    distinct_pairs = checkpoint(partial_counts.select("pair").distinct())
    sizes = np.zeros(
        max(1, math.ceil(distinct_pairs.count() / _PAIRS_PER_PART)), np.int64
    )
    partitioned = distinct_pairs.selectExpr(
        "pair", f"shiftright(pair, {ID_BITS}) % {len(sizes)} AS part"
    )
    hashed = checkpoint(
        partitioned.groupBy("part").applyInArrow(
            _build_partition_hash, "part long, size long, seeds binary, pairs binary"
        )
    )
    for partition, size in hashed.select("part", "size").collect():
        sizes[partition] = size
    index = PairCounts(hashed, sizes)

    def aggregate_counts() -> DataFrame:
        totals = reduce(
            DataFrame.union,
            (
                _tree_sum(partial_counts, index, partitions)
                for partitions in index.shares()
            ),
        )
        return hashed.join(totals, "part").mapInArrow(
            _flag_most_frequent, f"part long, {' binary, '.join(_VECTOR_DTYPES)} binary"
        )

    return PairCounts(run_and_checkpoint(spark, aggregate_counts), sizes)


def find(arrays: Arrays, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up pairs in the broadcast partitions and return the input indices and slots of those found."""
    partitions = (pairs >> ID_BITS) % len(arrays["sizes"])
    candidate_indices = np.flatnonzero(arrays["sizes"][partitions])
    pairs = pairs[candidate_indices]
    partitions = partitions[candidate_indices]
    sizes = arrays["sizes"][partitions]
    seed_offsets = offsets(perfect_hash.seed_count(arrays["sizes"]))[partitions]
    seeds = arrays["seeds"][seed_offsets + perfect_hash.buckets(pairs, sizes)]
    slots = offsets(arrays["sizes"])[partitions] + perfect_hash.compute_slots(
        pairs, seeds, sizes
    )
    is_match = arrays["pairs"][slots] == pairs
    return candidate_indices[is_match], slots[is_match]


def _build_partition_hash(rows: pa.Table) -> pa.Table:
    pairs = np.sort(rows["pair"].to_numpy())
    seeds, pair_indices = perfect_hash.build_perfect_hash(pairs)
    vectors = {"seeds": [seeds.tobytes()], "pairs": [pairs[pair_indices].tobytes()]}
    return pa.table({"part": rows["part"][:1], "size": [len(pairs)], **vectors})


def _tree_sum(
    partial_counts: DataFrame, index: PairCounts, partitions: range
) -> DataFrame:
    """Compute the `counts` vector of each `part` in `partitions` by tree aggregation."""
    broadcast_index = index.broadcast(partitions)

    def build_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_index.value["pairs"]), np.int64)
        node = 0
        for batch in batches:
            matched_indices, slots = find(
                broadcast_index.value, batch["pair"].to_numpy()
            )
            np.add.at(counts, slots, batch["n"].to_numpy()[matched_indices])
            node = batch["node"][0].as_py()
        for partition, vector in enumerate(
            np.split(counts, offsets(broadcast_index.value["sizes"])[1:-1])
        ):
            if vector.any():
                yield pa.record_batch(
                    {"part": [partition], "node": [node], "counts": [vector.tobytes()]}
                )

    def sum_vectors(vectors: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(vector, np.int64) for vector in vectors["counts"].to_pylist()
        )
        return pa.table(
            {
                "part": vectors["part"][:1],
                "node": vectors["node"][:1],
                "counts": [total.tobytes()],
            }
        )

    schema = "part long, node long, counts binary"
    vectors = checkpoint(
        partial_counts.selectExpr(
            "pair", "n", "spark_partition_id() AS node"
        ).mapInArrow(build_vectors, schema)
    )
    broadcast_index.destroy()
    max_node = vectors.selectExpr("coalesce(max(node), 0)").first()[0]
    while max_node:
        parents = vectors.withColumn("node", expr(f"node div {_FAN_IN}"))
        vectors, max_node = (
            parents.groupBy("part", "node").applyInArrow(sum_vectors, schema),
            max_node // _FAN_IN,
        )
    return vectors


def _flag_most_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag the most frequent pairs for each B id. All its pairs share a partition, so the maximum is found locally."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        pairs, counts = (
            np.frombuffer(row[name], np.int64) for name in ("pairs", "counts")
        )
        b_ids, group_indices = np.unique(pairs >> ID_BITS, return_inverse=True)
        max_counts = np.zeros(len(b_ids), np.int64)
        np.maximum.at(max_counts, group_indices, counts)
        row["is_best"] = (counts == max_counts[group_indices]).tobytes()
        yield pa.record_batch({name: [row[name]] for name in ("part", *_VECTOR_DTYPES)})
