"""Hashes of any spans of a byte string, all from one running sum."""

from __future__ import annotations

import numpy as np

#: Bytes that one call can hash.
MOST_BYTES = 1 << 22
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    powers = np.full(MOST_BYTES + 1024, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def running_sum(raw: np.ndarray) -> np.ndarray:
    """The sum that ``span_hashes`` reads, for an array of at most ``MOST_BYTES`` bytes and a little more."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * _UP[: len(raw)], out=total[1:])
    return total


def span_hashes(total: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
    """A 64-bit hash of each span; equal bytes have equal hashes wherever they stand."""
    hashes = (total[stops] - total[starts]) * _DOWN[: len(total)][starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))
