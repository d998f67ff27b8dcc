"""Hashes of many stretches of a text at once."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


def stretch_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of stretches of one text, from differences of one running sum; never 0."""
    if not len(start):
        return np.zeros(0, np.uint64)
    steps = np.full(len(data), MIX)
    steps[0] = 1
    inverse = np.full(len(data), np.uint64(pow(int(MIX), -1, 1 << 64)))
    inverse[0] = 1
    total = np.r_[np.uint64(0), np.cumsum(_LETTERS[data] * np.multiply.accumulate(steps))]
    return ((total[end] - total[start]) * np.multiply.accumulate(inverse)[start]) | np.uint64(1)
