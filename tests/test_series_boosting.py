"""Tests for compute and memory optimizations in per-series gradient boosting."""

import numpy as np
import pytest

from demandloom.kernels.boosting import (
    BoostingSettings,
    _HistogramLayout,
    bin_inputs,
    fit_predict,
)
from tests.support import measure_peak_memory


def test_duplicate_features_and_empty_bins_do_not_affect_predictions_or_histogram_memory():
    binary_features = (
        np.random.default_rng(0).integers(0, 2, (500, 8)).astype(np.float32)
    )
    labels = binary_features[:400] @ np.arange(8.0)
    boosting = BoostingSettings(tree_cnt=5)
    original, duplicated = (
        bin_inputs(np.tile(binary_features, repeats), 400, boosting.bins)
        for repeats in (1, 30)
    )
    np.testing.assert_array_equal(
        fit_predict(duplicated, labels, boosting),
        fit_predict(original, labels, boosting),
    )
    assert (
        measure_peak_memory(lambda: fit_predict(duplicated, labels, boosting))
        < 2 * 8 * len(duplicated.codes) * boosting.bins
    )


def test_root_histograms_use_sorted_runs_and_match_row_wise_predictions(monkeypatch):
    features = np.random.default_rng(1).normal(size=(1100, 70)).astype(np.float32)
    binned = bin_inputs(features, 1000, 64)
    labels = features[:1000] @ np.arange(70.0)
    boosting = BoostingSettings(tree_cnt=5)
    original_count = _HistogramLayout._count
    row_counts = []

    def spy_count(layout, weights, rows):
        row_counts.append(len(rows))
        return original_count(layout, weights, rows)

    monkeypatch.setattr(_HistogramLayout, "_count", spy_count)
    presorted_predictions = fit_predict(binned, labels, boosting)
    assert max(row_counts) <= len(labels) / 2
    monkeypatch.setattr(_HistogramLayout, "sort_rows", lambda _: None)
    np.testing.assert_array_equal(
        fit_predict(binned, labels, boosting), presorted_predictions
    )


@pytest.mark.parametrize("row_cnt", [255, 256, 3000])
def test_sorted_runs_omit_most_frequent_bin_per_feature_but_count_all_rows(row_cnt):
    rng = np.random.default_rng(2)
    codes = np.where(
        rng.random((12, row_cnt)) < 0.8,
        np.arange(12)[:, None],
        rng.integers(0, 12, (12, row_cnt)),
    )
    codes[5] = 3
    layout = _HistogramLayout(codes, 16)
    weights = 1 + rng.integers(-99, 100, row_cnt) / 2**20
    layout.sort_rows()
    expected = (codes[layout.features] <= layout.cuts[:, None]) @ weights
    np.testing.assert_array_equal(
        layout.count_below(weights, np.arange(row_cnt)), expected
    )
    assert sum(rows.size for table in layout._runs for rows in table) < codes.size / 3


@pytest.mark.parametrize(
    ("boosting", "layouts"),
    [
        (BoostingSettings(tree_cnt=4), 1),
        (BoostingSettings(tree_cnt=4, row_share=0.6), 1),
        (BoostingSettings(tree_cnt=4, column_share=0.5), 8),
    ],
)
def test_multi_target_fit_reuses_histogram_layout_and_matches_separate_fits(
    monkeypatch, boosting, layouts
):
    features = np.random.default_rng(3).normal(size=(330, 20)).astype(np.float32)
    labels = np.array(
        [
            features[:300] @ np.arange(20.0),
            np.full(300, 7.0),
            np.square(features[:300, 4]),
        ]
    )
    binned = bin_inputs(features, 300, boosting.bins)
    expected = [fit_predict(binned, target, boosting) for target in labels]
    original_init = _HistogramLayout.__init__
    init_calls = []

    def spy_init(layout, codes, bins):
        init_calls.append(codes.shape)
        original_init(layout, codes, bins)

    monkeypatch.setattr(_HistogramLayout, "__init__", spy_init)
    np.testing.assert_array_equal(fit_predict(binned, labels, boosting), expected)
    assert len(init_calls) == layouts
