"""64-bit hashes of many parts of a byte array at once."""

from __future__ import annotations

import numpy as np

BYTE = np.random.default_rng(41).integers(1, 2 ** 63, 256, np.uint64)
#: Each byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2 ** 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its end, wherever they lie."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE[data] * powers(BASE, len(data)), dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every position on, built from halves."""
    parts, width, factor = BYTE[data], 1, BASE
    whole, covered = None, 0
    while True:
        if size & width:  # append this power of two to what the lower bits cover
            whole = parts if whole is None else whole[:len(parts) - covered] * np.uint64(factor) + parts[covered:]
            covered += width
        if 2 * width > size:
            return mix(whole[:len(data) - size + 1])
        parts = parts[:-width] * np.uint64(factor) + parts[width:]
        width, factor = 2 * width, factor * factor % 2 ** 64
