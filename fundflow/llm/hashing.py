"""Vectorised 64-bit hashes of byte windows and words, for use inside Spark tasks.

Every hash depends only on the bytes hashed, never on their place or on the machine, so tasks
that meet the same passage or word in different documents give it the same name.
"""

from __future__ import annotations

import numpy as np

# Base of the polynomial hash (odd, so it has an inverse modulo 2**64) and the block of bytes
# hashed at a time, which bounds the memory that a very long text needs.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 19

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over the whole value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, where all spans lie in one block of values."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values)),
              out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(values) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def window_hashes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash of data[start:start+width] for each of the ascending starts, block by block."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        to = int(np.searchsorted(starts, first + BLOCK))
        block = data[first:int(starts[to - 1]) + width]
        own = starts[at:to] - first
        out[at:to] = span_hashes(block, own, own + width)
        at = to
    return out
