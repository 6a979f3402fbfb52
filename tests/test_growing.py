"""Tests for row subsampling in in-memory gradient boosting."""

import numpy as np
import pytest
from demandloom.kernels.sampling import draw_uniform, subsample_mask


def test_subsample_mask_selects_rows_with_uniform_draw_below_fraction():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 40_000)
    draws = draw_uniform(hashes, 42, 7)
    for fraction in (0, 0.3, draws[0], np.nextafter(draws[0], 1), 1 - 2**-40, 1):
        np.testing.assert_array_equal(
            subsample_mask(hashes, 42, 7, fraction), draws < fraction
        )
