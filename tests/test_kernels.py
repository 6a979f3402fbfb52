"""Tests for the NumPy kernels, using brute-force references and synthetic data with known patterns."""

import math
import pickle

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandloom.kernels import arima, holt_winters
from demandloom.kernels.boosting import BoostingSettings, bin_inputs, fit_predict
from demandloom.kernels.ensembles import Ensemble, TreeStructure
from demandloom.kernels.lstm import LstmNetwork, LstmSettings

WEEKLY_SEASONALITY = np.array([30.0, 10, 0, -5, 5, -25, -15])


def generate_regression_data(num_rows, seed=0):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(num_rows, 5)).astype(np.float32)
    features[rng.random(num_rows) < 0.2, 2] = np.nan
    features[:, 4] = 1
    labels = (
        3 * features[:, 0]
        + 4 * (features[:, 0] > 0) * (features[:, 1] > 0)
        + 5 * np.isnan(features[:, 2])
    )
    return features, labels + rng.normal(0, 0.1, num_rows)


def generate_seasonal_series(length, noise_std, seed=0):
    t = np.arange(length)
    return (
        500
        + 0.5 * t
        + WEEKLY_SEASONALITY[t % 7]
        + np.random.default_rng(seed).normal(0, noise_std, length)
    )


@pytest.mark.parametrize("count", [50, 5000])
def test_decision_stump_finds_optimal_split(count):
    rng = np.random.default_rng(count)
    features = rng.integers(0, 12, (count, 4)).astype(np.float32)
    labels = rng.normal(size=count)
    stump = BoostingSettings(tree_cnt=1, learning_rate=1, max_depth=1, min_leaf_rows=8)
    predictions = fit_predict(
        bin_inputs(np.vstack([features, features]), count, stump.bins), labels, stump
    )
    left_masks = [
        column <= threshold for column in features.T for threshold in range(12)
    ]
    candidates = [
        np.where(left, labels[left].mean(), labels[~left].mean())
        for left in left_masks
        if 8 <= left.sum() <= count - 8
    ]
    np.testing.assert_allclose(
        predictions,
        min(candidates, key=lambda preds: np.square(preds - labels).sum()),
        atol=1e-6,
    )


@pytest.mark.parametrize(
    "boosting", [BoostingSettings(), BoostingSettings(row_share=0.5, column_share=0.6)]
)
def test_boosting_learns_interactions_and_missing_values(boosting):
    features, labels = generate_regression_data(4000)
    predictions = fit_predict(
        bin_inputs(features, 3000, boosting.bins), labels[:3000], boosting
    )
    assert np.square(predictions - labels[3000:]).mean() < 0.02 * labels.var()


@pytest.mark.parametrize("labels", [[4.0], [4.0] * 60, [1.0, 7.0]])
def test_boosting_falls_back_to_mean_without_valid_splits(labels):
    features, _ = generate_regression_data(len(labels) + 2)
    assert fit_predict(
        bin_inputs(features, len(labels), 64), np.array(labels), BoostingSettings()
    ) == pytest.approx([4, 4])


def test_binning_preserves_resolution_in_upper_tail():
    values = np.concatenate([np.arange(5000) / 5, np.linspace(1e4, 1e6, 50)]).astype(
        np.float32
    )
    codes = bin_inputs(values[:, None], len(values), 32).codes[0]
    assert (
        len(set(codes[-50:])) >= 8 and len(set(codes[:-50])) >= 16 and codes.max() < 32
    )


FORECASTERS = {
    "arima": lambda history, steps: arima.forecast(history, steps, (14, 2, 7)),
    "holt_winters": lambda history, steps: holt_winters.forecast(history, steps, 7),
}


@pytest.mark.parametrize("method", FORECASTERS)
@pytest.mark.parametrize(
    ("count", "noise", "tolerance"), [(60, 0, 0.01), (700, 0, 0.01), (700, 3, 3)]
)
def test_forecasts_extrapolate_trend_and_weekly_seasonality(
    method, count, noise, tolerance
):
    forecasts = FORECASTERS[method](generate_seasonal_series(count, noise), 28)
    assert (
        np.abs(forecasts - generate_seasonal_series(count + 28, 0)[count:]).mean()
        < tolerance
    )


@pytest.mark.parametrize("method", FORECASTERS)
@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 0, 0, 1, -5, 10**14]), min_size=60, max_size=130))
def test_forecasts_stay_finite_on_degenerate_series(method, values):
    assert np.isfinite(FORECASTERS[method](np.array(values, float), 31)).all()


def test_arima_recovers_autoregression_in_first_differences():
    diffs = np.random.default_rng(1).normal(size=4000)
    for t in range(1, len(diffs)):
        diffs[t] += 0.7 * diffs[t - 1]
    history = np.cumsum(np.append(diffs, 5))
    forecast_diffs = np.diff(arima.forecast(history, 3, (1, 1, 0)), prepend=history[-1])
    assert forecast_diffs == pytest.approx(5 * 0.7 ** np.arange(1, 4), rel=0.1)


def test_holt_winters_tracks_level_shift_and_preserves_seasonality():
    forecasts = holt_winters.forecast(
        generate_seasonal_series(500, 2) + 300 * (np.arange(500) > 450), 21, 7
    )
    assert np.abs(forecasts - 300 - generate_seasonal_series(521, 0)[500:]).mean() < 10
    assert np.ptp(forecasts[7:] - forecasts[:-7]) < 1e-9


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(2)
    network = LstmNetwork(LstmSettings(units=3), np.float64)
    sequences = rng.random((5, 6))
    targets = rng.random(5)
    network.weights += rng.normal(0, 0.3, len(network.weights))
    gradient = network.loss_and_gradient(sequences, targets)[1]
    for index, weight in enumerate(network.weights.copy()):
        losses = []
        for delta in (1e-6, -1e-6, 0):
            network.weights[index] = weight + delta
            losses.append(network.loss_and_gradient(sequences, targets)[0])
        assert gradient[index] == pytest.approx(
            (losses[0] - losses[1]) / 2e-6, abs=1e-7
        )


def test_lstm_learns_weekly_seasonality():
    windows = np.lib.stride_tricks.sliding_window_view(
        (WEEKLY_SEASONALITY[np.arange(400) % 7] + 25) / 55, 11
    )
    network = LstmNetwork(LstmSettings())
    losses = list(network.train(windows[:350, :10], windows[:350, 10]))
    assert len(losses) == 50 and losses[-1] < losses[0] / 20
    assert np.abs(network.predict(windows[350:, :10]) - windows[350:, 10]).max() < 0.1


@pytest.mark.parametrize("split_cnts", [[], [0], [2, 0, 1]])
def test_pickle_round_trip_preserves_all_nodes(split_cnts):
    model = Ensemble(1.5)
    rng = np.random.default_rng(0)
    for split_cnt in split_cnts:
        indices = np.arange(split_cnt, dtype=np.int32)
        tree = TreeStructure(
            indices, indices[::-1], rng.normal(size=split_cnt).astype(np.float32)
        )
        model.add(tree, rng.normal(size=tree.size), rng.integers(1, 9, tree.size))
    assert list(pickle.loads(pickle.dumps(model)).nodes()) == list(model.nodes())
