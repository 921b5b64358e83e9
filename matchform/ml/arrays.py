"""NumPy helpers for the work inside a task."""

import numpy as np

from matchform.columns import OUTCOMES

N_CLASSES = len(OUTCOMES)

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Log probabilities from scores with one row per class."""
    shifted = scores - scores.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities from scores with one row per class."""
    odds = np.exp(scores - scores.max(axis=0))
    return odds / odds.sum(axis=0)


def one_hot_encode(labels: np.ndarray) -> np.ndarray:
    """One row per class, true where the label is that class."""
    return labels == np.arange(N_CLASSES)[:, None]


def seeded_hash(keys: np.ndarray, seed: int) -> np.ndarray:
    """Random 64-bit numbers that depend only on each key and the seed.

    Draws made this way are the same however rows are partitioned and however often a task runs.
    """
    mixed = keys.astype(np.uint64) + np.uint64((seed + 1) * _INCREMENT % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * multiplier
    return mixed ^ (mixed >> np.uint64(31))
