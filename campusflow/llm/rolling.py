"""64-bit hashes of all stretches of a sequence, from prefix sums."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Values by which sequences of bytes are hashed.
BYTE_HASHES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Stretches:
    """Hashes the values from any position to any other; ``values`` are
    themselves 64-bit hashes of the sequence's items."""

    raised, lowered = powers(BASE, 1 << 16), powers(INVERSE, 1 << 16)

    def __init__(self, values: np.ndarray):
        size = len(values) + 1
        if size > len(Stretches.raised):
            Stretches.raised, Stretches.lowered = powers(BASE, 2 * size), powers(INVERSE, 2 * size)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * self.raised[: size - 1], dtype=np.uint64)))

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.lowered[starts]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(32)
