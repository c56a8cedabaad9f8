"""Hashing of NumPy arrays inside a task."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of SplitMix64. All are odd.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers scrambled so that every bit depends on every other."""
    numbers = (numbers ^ numbers >> 30) * np.uint64(_MIX_MULTIPLIERS[0])
    numbers = (numbers ^ numbers >> 27) * np.uint64(_MIX_MULTIPLIERS[1])
    return numbers ^ numbers >> 31


def drawn(seeds: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """A random number for each seed and counter, which depends on nothing else."""
    return mix64(
        seeds[:, None] + (counters.astype(np.uint64) + 1) * np.uint64(GOLDEN_GAMMA)
    )
