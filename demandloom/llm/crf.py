"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A label sequence scores ``features @ weights`` at every position with label 1, plus ``transitions[a, b]`` wherever label
b follows label a. Sequences are concatenated, and ``offsets`` holds each start offset followed by the final end offset.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from demandloom.llm.learning import Adam


class CrfParams(NamedTuple):
    """The feature weights and transition scores of a CRF."""

    weights: np.ndarray
    transitions: np.ndarray


def viterbi(
    scores: Sequence[float], transitions: Sequence[Sequence[float]]
) -> bytearray:
    """Decode the best label sequence, given the emission score of label 1 at each position. Ties resolve to label 1.

    Uses one byte per position, which first holds the backpointers for both labels and then the decoded label.
    """
    path = bytearray(len(scores))
    if not path:
        return path
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    best_0, best_1 = 0.0, scores[0]
    for i in range(1, len(path)):
        path[i] = (best_1 + trans_10 >= best_0 + trans_00) | (
            best_1 + trans_11 >= best_0 + trans_01
        ) << 1
        best_0, best_1 = (
            max(best_1 + trans_10, best_0 + trans_00),
            max(best_1 + trans_11, best_0 + trans_01) + scores[i],
        )
    label = int(best_1 >= best_0)
    for i in reversed(range(len(path))):
        path[i], label = label, path[i] >> label & 1
    return path


def gradient(
    params: CrfParams, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> CrfParams:
    """Compute the negative log-likelihood gradient over all sequences with the forward-backward algorithm."""
    lengths = np.diff(offsets)
    steps = [offsets[:-1][lengths > t] + t for t in range(1, lengths.max())]
    emissions = np.outer(features @ params.weights, [0, 1])
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for idx in steps:
        forward[idx] += np.logaddexp.reduce(
            forward[idx - 1, :, None] + params.transitions, axis=1
        )
    for idx in reversed(steps):
        backward[idx - 1] = np.logaddexp.reduce(
            (emissions[idx] + backward[idx])[:, None] + params.transitions, axis=2
        )

    log_z = np.logaddexp.reduce(forward + backward, axis=1)
    next_idx = np.concatenate([np.arange(0), *steps])
    pair_log_probs = (
        forward[next_idx - 1, :, None]
        + params.transitions
        + (emissions + backward - log_z[:, None])[next_idx, None]
    )
    observed_counts = np.bincount(
        2 * labels[next_idx - 1] + labels[next_idx], minlength=4
    ).reshape(2, 2)
    marginals = np.exp(forward[:, 1] + backward[:, 1] - log_z)
    return CrfParams(
        (marginals - labels) @ features,
        np.exp(pair_log_probs).sum(axis=0) - observed_counts,
    )


def train(
    prior: CrfParams,
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float,
    num_steps: int,
    learning_rate: float,
) -> CrfParams:
    """Fit the MAP parameters under a Gaussian prior with mean ``prior`` and precision ``l2_penalty``."""
    params = CrfParams(*(values.astype(np.float64) for values in prior))
    optimiser = Adam(params, learning_rate)
    for _ in range(num_steps if len(labels) else 0):
        grads = gradient(params, features, labels, offsets)
        optimiser.step(
            [
                grad + l2_penalty * (param - mean)
                for grad, param, mean in zip(grads, params, prior)
            ]
        )
    return params
