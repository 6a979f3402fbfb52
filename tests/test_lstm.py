"""Tests for LSTM buffer reuse across batches."""

import numpy as np

from demandloom.kernels.lstm import LstmNetwork, LstmSettings
from tests.support import measure_peak_memory


def test_buffers_are_reused_across_batches_without_stale_values():
    rng = np.random.default_rng(0)
    warm_network = LstmNetwork(LstmSettings())
    fresh_network = LstmNetwork(LstmSettings())
    for batch_size in (16, 7):
        warm_network.loss_and_gradient(
            rng.random((batch_size, 40)), rng.random(batch_size)
        )
    batch = (rng.random((16, 40)), rng.random(16))
    gate_bytes = 16 * 40 * 4 * LstmSettings.units * warm_network.weights.itemsize
    assert (
        measure_peak_memory(lambda: warm_network.loss_and_gradient(*batch))
        < 2 * gate_bytes
    )
    np.testing.assert_equal(
        warm_network.loss_and_gradient(*batch), fresh_network.loss_and_gradient(*batch)
    )


def test_training_step_does_not_copy_gate_buffers():
    rng = np.random.default_rng(0)
    network = LstmNetwork(LstmSettings())
    batch = (rng.random((16, 80)), rng.random(16))
    gate_bytes = 16 * 80 * 4 * LstmSettings.units * 4
    network.loss_and_gradient(*batch)
    assert (
        measure_peak_memory(lambda: network.loss_and_gradient(*batch)) < gate_bytes / 2
    )
