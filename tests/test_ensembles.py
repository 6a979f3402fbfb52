"""Tests for decision tree traversal."""

import numpy as np
import pytest

from demandloom.kernels.ensembles import TreeStructure
from tests.support import measure_peak_memory


@pytest.mark.parametrize("split_cnt", [0, 30, 127, 128])
def test_leaf_assignment_matches_reference_and_bounds_memory_for_small_trees(split_cnt):
    rng = np.random.default_rng(split_cnt)
    bin_codes = rng.integers(0, 64, (20, 50_000), np.uint8)
    tree = TreeStructure(
        np.arange(split_cnt),
        rng.integers(0, 20, split_cnt),
        rng.integers(20, 44, split_cnt),
    )
    expected = np.zeros(bin_codes.shape[1], np.intp)
    for left, parent, feature, threshold in tree.splits():
        expected = np.where(
            expected == parent, left + (bin_codes[feature] > threshold), expected
        )
    np.testing.assert_array_equal(tree.leaves(bin_codes), expected)
    assert (
        tree.size > 256
        or measure_peak_memory(lambda: tree.leaves(bin_codes)) < 1.5 * expected.nbytes
    )
