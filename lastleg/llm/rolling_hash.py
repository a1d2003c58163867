"""Hash arbitrary subarrays in constant time each."""

import numpy as np

_BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """A polynomial hash modulo 2**64. Equal subarrays have the same hash at any position, even in different arrays."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), _BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverse_powers = np.full(
            len(values), pow(_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix_bits(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of the given length."""
        return self.between(
            slice(max(len(self._sums) - length, 0)), slice(length, None)
        )


def mix_bits(hashes: np.ndarray) -> np.ndarray:
    """Mix each hash so that every input bit affects the high-order bits."""
    return (hashes ^ hashes >> 32) * np.uint64(_BASE)
