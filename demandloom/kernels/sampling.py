"""Deterministic sampling by row hash rather than row position, so that every task makes the same draws."""

import math

import numpy as np

# SplitMix64 shifts and multipliers.
_MIXING_STEPS = (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)
# Poisson(1) CDF: the probability that a row appears at most 0, 1, 2, ... times in a bootstrap sample.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(16)])
# Mix hashes in blocks small enough to stay in the CPU cache.
_HASH_BLOCK_SIZE = 2**14


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values so that every input bit affects the high bits of the result."""
    for shift, multiplier in _MIXING_STEPS:
        values = (values ^ (values >> shift)) * multiplier
    return values


def draw_uniform(hashes: np.ndarray, seed: int, tree_no: int) -> np.ndarray:
    """Draw a uniform value in [0, 1) for each row, seeded per tree."""
    return (
        mix_hashes(hashes.view(np.uint64) + _tree_seed_offset(seed, tree_no)) >> 32
    ) / 2**32


def subsample_mask(
    hashes: np.ndarray, seed: int, tree_no: int, fraction: float
) -> np.ndarray:
    """Return a mask of the rows whose :func:`draw_uniform` value is below ``fraction``."""
    mask = np.empty(len(hashes), bool)
    cutoff = math.ceil(fraction * 2**32) << 32
    offset = _tree_seed_offset(seed, tree_no)
    for block in (
        slice(start, start + _HASH_BLOCK_SIZE)
        for start in range(0, len(hashes), _HASH_BLOCK_SIZE)
    ):
        mask[block] = mix_hashes(hashes[block].view(np.uint64) + offset) < cutoff
    return mask


def _tree_seed_offset(seed: int, tree_no: int) -> np.uint64:
    return np.random.default_rng((seed, tree_no, 1)).integers(2**64, dtype=np.uint64)


def bootstrap_counts(hashes: np.ndarray, seed: int, tree_no: int) -> np.ndarray:
    """Return the number of times each row appears in a tree's bootstrap sample."""
    return np.searchsorted(_POISSON_CDF, draw_uniform(hashes, seed, tree_no))
