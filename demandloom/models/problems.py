"""Training task definitions for the pooled learner: train and test rows, input features and model settings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from demandloom.kernels.boosting import MISSING, BoostingSettings
from demandloom.kernels.ensembles import ForestSettings

Trials = Mapping[int, BoostingSettings | ForestSettings]


@dataclass(frozen=True)
class InputSpec:
    """A model's input ``positions`` in ``features``, each standardised as (value - centre) / scale, with scale > 0."""

    positions: Sequence[int]
    centres: Sequence[float] | float = 0.0
    scales: Sequence[float] | float = 1.0

    def __post_init__(self) -> None:
        if not len(self.positions) or not np.all(np.greater(self.scales, 0)):
            raise ValueError("a model needs at least one input, and scales above zero")

    def readings(self) -> list[tuple[int, float, float]]:
        """Return the position, centre and scale of each input."""
        triples = np.broadcast(self.positions, self.centres, self.scales)
        return [
            (int(position), float(centre), float(scale))
            for position, centre, scale in triples
        ]

    def raw_edges(self, edges: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Map each input's bin edges to the largest raw values that standardise to at most them, by binary search."""
        sizes = list(map(len, edges))
        flat_edges = np.concatenate(edges)
        _, centres, scales = np.repeat(self.readings(), sizes, axis=0).T
        max_rank = int(np.float32(-MISSING).view(np.int32))
        low = np.full(len(flat_edges), -max_rank)
        high = np.full(len(flat_edges), max_rank)
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_below = (
                standardize_features(_ranks_to_floats(middle), centres, scales)
                <= flat_edges
            )
            low = np.where(is_below, middle, low)
            high = np.where(is_below, high, middle - 1)
        return np.split(_ranks_to_floats(low), np.cumsum(sizes[:-1], dtype=int))


def standardize_features(
    values: np.ndarray,
    centre: float | np.ndarray = 0.0,
    scale: float | np.ndarray = 1.0,
) -> np.ndarray:
    """Return standardised feature values as float32, with nulls replaced by ``MISSING``."""
    with np.errstate(over="ignore"):
        scaled = ((values.astype(np.float64) - centre) / scale).astype(np.float32)
    return np.minimum(np.fmax(scaled, MISSING, out=scaled), -MISSING, out=scaled)


def _ranks_to_floats(ranks: np.ndarray) -> np.ndarray:
    """Convert ranks (signed distances from zero in ULPs) to float32 values."""
    return np.copysign(
        np.abs(ranks).astype(np.int32).view(np.float32), ranks.astype(np.float32)
    )


@dataclass(frozen=True)
class TrainingTask:
    """A train/test split, defined by filters on the examples, and the settings to fit, keyed by trial number.

    Forecast days and folds are tasks over the same stored examples, so the data is not copied for each one.
    """

    is_train: Column
    is_test: Column
    inputs: InputSpec
    trials: Trials
