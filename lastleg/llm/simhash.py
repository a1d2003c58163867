"""Detect near-duplicate documents with SimHash and covering locality-sensitive hashing.

See Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Each bit is labelled with a vector of
radius + 1 bits, and each non-zero vector v defines a mask: the bits whose label has an odd dot product with v. The
labels of `radius` bits cannot span that space, so at least one mask excludes all the differing bits, and the two
fingerprints collide under that mask.

Fingerprints are deduplicated first. Any bucket that is still oversized is split again with covering masks over its
unmasked bits, which halves the number of those bits without losing any edges. Each bucket emits a spanning forest
rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    lower,
    lpad,
    struct,
)

from lastleg.llm.batches import apply_text_udf, to_utf8_bytes
from lastleg.llm.documents import (
    DOCUMENT_KEY,
    deduplicate_by_key,
    key_columns,
    unpack_row,
)
from lastleg.llm.steps import constant, checkpoint, run_and_checkpoint
from lastleg.operators.components import connected_components
from lastleg.operators.joins import join_lookup

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_size: int = 512,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (16 hex digits) and `component_id`, the smallest id in its group.

    Groups are connected components, with an edge between fingerprints within Hamming distance `radius`. A fingerprint
    bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, after ASCII lowercasing. A
    text shorter than a shingle is treated as one shingle; a null text or one without words has fingerprint zero.
    Duplicate rows are preserved. Rows with a null id are grouped normally, but `component_id` is null only if the group
    has no other id. `bucket_size` limits the work per bucket and does not affect the result. Other columns are ignored,
    and empty input gives empty output. A very long text needs about 10 times its size in memory.
    """
    rows = _with_roots(documents, shingle_words, radius, bucket_size)
    groups = rows.groupBy("root").agg(
        F.min("doc_id").alias("least"), count("*").alias("members")
    )
    return join_lookup(rows, groups.filter(col("members") > 1), ["root"]).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        coalesce("least", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_size: int = 512,
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` group, choosing the smallest id and preserving all columns."""
    rows = _with_roots(documents, shingle_words, radius, bucket_size)
    representative_keys = (
        rows.groupBy("root")
        .agg(F.min(struct(*DOCUMENT_KEY)).alias("key"))
        .select("key.*")
    )
    return unpack_row(
        deduplicate_by_key(documents).join(
            representative_keys, DOCUMENT_KEY, "left_semi"
        )
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash fingerprint of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return signed 64-bit masks that include `fixed_bits`. For any `radius` other bits, some mask excludes them all."""
    # Unit vectors come first, so that every mask gains a bit as long as more than `radius` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not fixed_bits & bit
    ]
    return [
        fixed_bits
        + sum(
            bit
            for bit, label in zip(free_bits, cycle(vectors))
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) that give the same connected components as all `fingerprint` pairs within `radius`."""
    if bucket_size < 2**radius:
        raise ValueError(f"a bucket must be able to hold {2**radius} fingerprints")
    pending = fingerprints.select("fingerprint").distinct().withColumn("mask", lit(0))
    masks, bounded_buckets = [0], []
    while masks:
        mask_families = constant(
            {mask: covering_masks(radius, mask) for mask in masks},
            "map<string,array<long>>",
        )
        hashed = pending.select(
            "fingerprint",
            explode(mask_families[col("mask").cast("string")]).alias("mask"),
        )
        hashed = hashed.withColumn("bucket", col("fingerprint").bitwiseAND(col("mask")))
        bucket_counts = (
            hashed.groupBy("bucket", "mask").count().filter(col("count") > 1)
        )
        collisions = checkpoint(hashed.join(bucket_counts, ["bucket", "mask"]))
        bounded_buckets.append(collisions.filter(col("count") <= bucket_size))
        pending = (
            collisions.filter(col("count") > bucket_size)
            .select("fingerprint", "mask")
            .distinct()
        )
        masks = (
            collisions.filter(col("count") > bucket_size)
            .agg(collect_set("mask"))
            .first()[0]
        )

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.hstack(
                [
                    _spanning_forest(bucket.values.to_numpy(), radius)
                    for bucket in batch["members"]
                ]
            )
            yield pa.record_batch({"a": edges[0], "b": edges[1]})

    buckets = reduce(DataFrame.unionByName, bounded_buckets).groupBy("bucket", "mask")
    return (
        buckets.agg(collect_list("fingerprint").alias("members"))
        .mapInArrow(build_spanning_forests, "a long, b long")
        .distinct()
    )


def _with_roots(
    documents: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each row's id, key and fingerprint, with the `root` of its connected component."""
    fingerprint = apply_text_udf(
        lambda texts: pa.array(
            [simhash(text, shingle_words) for text in to_utf8_bytes(texts)]
        ),
        "long",
    )
    rows = checkpoint(
        documents.select("doc_id", *key_columns(), fingerprint.alias("fingerprint"))
    )
    edges = run_and_checkpoint(
        rows.sparkSession, lambda: link_fingerprints(rows, radius, bucket_size)
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return join_lookup(rows, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _spanning_forest(members: np.ndarray, radius: int) -> np.ndarray:
    """Return a two-row edge array linking each non-root member to the smallest one in its component of the bucket."""
    members = np.sort(members)
    adjacency = np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= radius
    roots = adjacency.argmax(axis=1)
    while (
        (min_roots := np.where(adjacency, roots, len(members)).min(axis=1)) != roots
    ).any():
        roots = min_roots[min_roots]
    return np.stack([members, members[roots]])[:, members != members[roots]]
