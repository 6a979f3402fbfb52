"""Moments of every pair of columns, computed over the rows where both are non-missing."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np


class GroupStats(NamedTuple):
    """Per-group statistics as (columns, groups) matrices. A column is either present in all of a group's rows or NaN.

    ``inner`` holds each group's sum of products of deviations, for the ordered column pairs that vary within groups.
    """

    sizes: np.ndarray
    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    inner: Mapping[tuple[int, int], np.ndarray]


def compute_pairwise_moments(
    blocks: Iterable[np.ndarray], n_cols: int
) -> dict[str, np.ndarray]:
    """Aggregate row blocks, with NaN for missing values, into matrices where cell [a, b] describes that column pair.

    ``rows`` counts the pairwise-complete rows and ``products`` sums the products of deviations from the pair's means.
    ``mean``, ``squares`` (sum of squared deviations), ``low`` and ``high`` describe column a over those rows.
    """
    transposed = (np.ascontiguousarray(block.T) for block in blocks)
    return compute_grouped_pairwise_moments(
        (GroupStats(np.ones(x.shape[1]), x, x, x, {}) for x in transposed), n_cols
    )


def compute_grouped_pairwise_moments(
    blocks: Iterable[GroupStats], n_cols: int
) -> dict[str, np.ndarray]:
    """Compute the same result as :func:`compute_pairwise_moments` from pre-aggregated groups."""
    counts, sums, squares, products = np.zeros((4, n_cols, n_cols))
    mins, maxs = np.full((2, n_cols, n_cols), np.nan)
    # Shift each column by one of its values to avoid catastrophic cancellation from a large common offset.
    shift = np.full(n_cols, np.nan)
    for sizes, means, group_mins, group_maxs, group_products in blocks:
        shift = np.where(np.isnan(shift), np.fmin.reduce(means, axis=1), shift)
        present = ~np.isnan(means)
        weights = present * sizes
        shifted = np.where(present, means - shift[:, None], 0)
        counts += present @ weights.T
        sums += shifted @ weights.T
        squares += np.square(shifted) @ weights.T
        products += shifted @ (shifted * sizes).T
        for (col_a, col_b), within_group in group_products.items():
            products[col_a, col_b] += within_group.sum()
            if col_a == col_b:
                squares[col_a] += present @ within_group
        for col, col_present in enumerate(present):
            selector = slice(None) if col_present.all() else col_present
            mins[:, col] = np.fmin(
                mins[:, col],
                np.fmin.reduce(group_mins[:, selector], axis=1, initial=np.nan),
            )
            maxs[:, col] = np.fmax(
                maxs[:, col],
                np.fmax.reduce(group_maxs[:, selector], axis=1, initial=np.nan),
            )

    shifted_means = sums / np.maximum(counts, 1)
    products -= sums * shifted_means.T
    return {
        "rows": counts,
        "products": (products + products.T) / 2,
        "mean": shift[:, None] + shifted_means,
        "squares": squares - sums * shifted_means,
        "low": mins,
        "high": maxs,
    }
