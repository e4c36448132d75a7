"""Hashing for deterministic sampling inside tasks, independent of row order and partitioning."""

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value with SplitMix64 (Steele et al., 2014)."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
