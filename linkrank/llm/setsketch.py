"""SetSketch registers of hashed sets, and what two sketches say about overlap.

Each of m registers keeps the smallest exponentially distributed value over a
set's elements, truncated to a step of a geometric scale with base b (Ertl,
"SetSketch: Filling the Gap between MinHash and HyperLogLog", VLDB 2021).  The
sketch of a union is the register-wise maximum.  Equal registers are about as
frequent as the Jaccard similarity, so groups of registers serve as keys of a
locality-sensitive search.
"""

from __future__ import annotations

import numpy as np

REGISTERS = 128
BASE = 1.001
RATE = 20.0
_TOP = 2 ** 16 - 1

_MULTIPLIERS = np.random.default_rng(20).integers(0, 2 ** 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Registers (uint16) of a set of 64-bit hashes; all 0 for an empty set."""
    if not len(hashes):
        return np.zeros(REGISTERS, np.uint16)
    least = np.full(REGISTERS, 2 ** 64 - 1, np.uint64)
    for i in range(0, len(hashes), 256):
        np.minimum(least, (hashes[i:i + 256, None] * _MULTIPLIERS).min(0), out=least)
    uniform = (least.astype(np.float64) + 0.5) / 2.0 ** 64
    smallest = -np.log1p(-np.minimum(uniform, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, _TOP).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of both sets."""
    return np.maximum(a, b)


def _exceeds(x: np.ndarray) -> np.ndarray:
    """Chance that a register of one set is above the other's, when a share x
    of the union's smallest values comes from elements only it has."""
    return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def log_likelihood(similarity, size_a, size_b, above, below, equal):
    """Joint log-likelihood of a Jaccard similarity, given both set sizes and
    how many registers of a are above, below and equal to those of b."""
    u = size_a / (size_a + size_b)
    v = size_b / (size_a + size_b)
    up, down = _exceeds(u - v * similarity), _exceeds(v - u * similarity)
    floor = 1e-12
    return (above * np.log(np.maximum(up, floor)) + below * np.log(np.maximum(down, floor))
            + equal * np.log(np.maximum(1 - up - down, floor)))


def compare(one: np.ndarray, size: int, many: np.ndarray, sizes: np.ndarray,
            threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Most likely similarity of one set to each of many, and the drop in
    log-likelihood from it to the best similarity of at least ``threshold``.

    With a base this close to 1 the likelihood peaks at a root of a quadratic."""
    above = (one > many).sum(1)
    equal = (one == many).sum(1)
    below = REGISTERS - above - equal
    u, v = size / (size + sizes), sizes / (size + sizes)
    highest = np.minimum(size, sizes) / np.maximum(size, sizes)
    a, b, c = u * v * REGISTERS, equal * (u * u + v * v) + above * v * v + below * u * u, equal * u * v
    likely = np.minimum((b - np.sqrt(np.maximum(b * b - 4 * a * c, 0))) / (2 * a), highest)
    counts = (float(size), sizes.astype(float), above, below, equal)
    drop = log_likelihood(likely, *counts) - log_likelihood(np.maximum(likely, threshold), *counts)
    return likely, np.where(highest < threshold, np.inf, drop)
