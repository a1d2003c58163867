"""Minimal perfect hashing of a bounded set of 64-bit keys: n keys map to slots 0 to n - 1.

See Belazzougui et al., "Hash, Displace, and Compress" (2009). Keys are hashed into buckets with an average size of two.
Each bucket stores a seed that maps its keys to free slots, and a singleton bucket stores its slot directly. This takes
16 bits per key, and a lookup reads one seed. Keys outside the set also map to a slot, so callers must store a value in
each slot to verify membership.

Large sets are partitioned with Spark, and each task hashes the partitions assigned to it.
"""

from itertools import count

import numpy as np
from numpy.typing import ArrayLike

SEED_TYPE = np.dtype("<i4")

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def seed_count(num_keys: ArrayLike) -> ArrayLike:
    return (num_keys + 1) // 2


def buckets(keys: np.ndarray, num_keys: ArrayLike) -> np.ndarray:
    """Return the bucket (seed index) of each key, for a set of `num_keys` keys."""
    return _hash_to_range(seed_count(num_keys), keys, 0)


def compute_slots(
    keys: np.ndarray, key_seeds: np.ndarray, num_keys: ArrayLike
) -> np.ndarray:
    return np.where(
        key_seeds < 0, ~key_seeds, _hash_to_range(num_keys, keys, key_seeds)
    )


def build_perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket seeds for a set of distinct keys, and the index of the key in each slot.

    Buckets of the same size are tested together against each candidate seed.
    """
    num_keys = len(keys)
    if (np.diff(np.sort(keys)) == 0).any():
        raise ValueError("the keys of a perfect hash must be distinct")
    bucket_ids = buckets(keys, num_keys)
    sorted_indices = np.argsort(bucket_ids, kind="stable")
    bucket_sizes = np.bincount(bucket_ids)[bucket_ids[sorted_indices]]
    seeds = np.zeros(seed_count(num_keys), SEED_TYPE)
    slot_to_key = np.full(num_keys, -1)
    reservations = np.full(num_keys, -1)
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = sorted_indices[bucket_sizes == bucket_size].reshape(-1, bucket_size)
        candidate_seeds = count(1)
        while len(pending):
            seed = next(candidate_seeds)
            candidate_slots = _hash_to_range(num_keys, keys[pending], seed)
            collision_free = (slot_to_key[candidate_slots] < 0).all(axis=1)
            reservations[candidate_slots[collision_free]] = pending[collision_free]
            collision_free &= (reservations[candidate_slots] == pending).all(axis=1)
            (
                slot_to_key[candidate_slots[collision_free]],
                seeds[bucket_ids[pending[collision_free, 0]]],
            ) = (pending[collision_free], seed)
            pending = pending[~collision_free]
    singletons = sorted_indices[bucket_sizes == 1]
    free_slots = np.flatnonzero(slot_to_key < 0)
    slot_to_key[free_slots], seeds[bucket_ids[singletons]] = singletons, ~free_slots
    return seeds, slot_to_key


def _hash_to_range(limit: ArrayLike, keys: np.ndarray, seed: ArrayLike) -> np.ndarray:
    mixed = keys.astype(np.uint64) + np.atleast_1d(seed).astype(np.uint64) * _INCREMENT
    mixed = (mixed ^ mixed >> 30) * _MULTIPLIERS[0]
    mixed = (mixed ^ mixed >> 27) * _MULTIPLIERS[1]
    return ((mixed ^ mixed >> 31) >> 1).astype(np.int64) % limit
