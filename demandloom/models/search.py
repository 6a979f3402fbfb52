"""Cross-validated random search over boosted-tree hyperparameters."""

import logging
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    collect_list,
    desc,
    element_at,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from demandloom.functions.numbers import integer_divide
from demandloom.kernels.boosting import BoostingSettings
from demandloom.models import boosted
from demandloom.models.ledger import Ledger
from demandloom.models.problems import InputSpec, TrainingTask, Trials
from demandloom.models.store import build_store
from demandloom.runtime import new_scratch_path

log = logging.getLogger(__name__)

# The sort order that puts each metric's best score first.
_SORT_ORDER_BY_METRIC = {"mse": asc, "r2": desc}


@dataclass(frozen=True)
class SearchConfig:
    """Search space and scoring configuration for a random search.

    Attributes:
        space: Candidate values, keyed by hyperparameter name.
        draws: The number of distinct combinations to sample.
        folds: The number of cross-validation folds.
        metric: ``mse`` (lower is better) or ``r2`` (higher is better).
        base: The fixed hyperparameters. Its seed also controls the sampling.
        ledger: Directory that stores the scores of completed fits. An interrupted search restarted with the same
            directory runs only the missing fits. Defaults to scratch space.
    """

    space: Mapping[str, Sequence[float]]
    draws: int
    folds: int
    metric: str
    base: BoostingSettings = BoostingSettings()
    ledger: str | None = None

    def __post_init__(self) -> None:
        if self.metric not in _SORT_ORDER_BY_METRIC:
            raise ValueError(f"metric must be 'mse' or 'r2', not {self.metric!r}")

    def trials(self) -> Trials:
        """Sample ``draws`` hyperparameter combinations, numbered from 1, or the full grid if it is no larger."""
        shape = [len(values) for values in self.space.values()]
        grid_size = math.prod(shape)
        grid_indices = random.Random(self.base.seed).sample(
            range(grid_size), min(self.draws, grid_size)
        )
        return {
            trial_no: self._settings(np.unravel_index(index, shape))
            for trial_no, index in enumerate(grid_indices, start=1)
        }

    def problems(
        self, fold_no: Column, inputs: Sequence[InputSpec]
    ) -> list[TrainingTask]:
        """Build one task per held-out fold, with its ``inputs`` and all trials. Rows with a null ``fold_no`` are excluded."""
        trials = self.trials()
        return [
            TrainingTask(fold_no != fold, fold_no == fold, inputs[fold], trials)
            for fold in range(self.folds)
        ]

    def _settings(self, value_indices: Sequence[int]) -> BoostingSettings:
        overrides = {
            name: values[index]
            for (name, values), index in zip(self.space.items(), value_indices)
        }
        return replace(self.base, **overrides)


def cross_validate(
    examples: DataFrame,
    keys: Sequence[str],
    tasks: Sequence[TrainingTask],
    config: SearchConfig,
) -> DataFrame:
    """Score the :meth:`SearchConfig.problems` of one or more searches, concatenated in order, on one binned store.

    Returns one row per zero-based ``search_no`` and ``trial_no``, with the sampled hyperparameters, per-fold scores,
    their mean and ``is_best``. Ties go to the lower trial number. Scores are saved to the ledger after each batch of fits.
    """
    spark = examples.sparkSession
    store = build_store(examples, keys, tasks)
    ledger = Ledger(
        spark, config.ledger or new_scratch_path(spark, "ledger"), store.digests()
    )
    pending_fits = ledger.missing(store.fits)
    num_completed = len(store.fits) - len(pending_fits)
    for batch in boosted.waves(store, pending_fits):
        log.info(
            "%d of %d fits are in the ledger; making %d more",
            num_completed,
            len(store.fits),
            len(batch),
        )
        ledger.record(batch, boosted.forecasts(store, batch))
        num_completed += len(batch)
    return _rank_trials(ledger.scores(store.fits), config)


def _rank_trials(fold_scores: DataFrame, config: SearchConfig) -> DataFrame:
    trials = config.trials()
    fold_scores_col = f"fold_{config.metric}"
    mean_score_col = f"mean_{config.metric}"
    search_no = (
        integer_divide(col("problem_no"), lit(config.folds))
        .cast("int")
        .alias("search_no")
    )
    ordered_scores = sort_array(collect_list(struct("problem_no", config.metric)))[
        config.metric
    ]
    scores = fold_scores.groupBy(
        search_no, col("trial_no").cast("int").alias("trial_no")
    ).agg(ordered_scores.alias(fold_scores_col))
    score_sum = aggregate(fold_scores_col, lit(0.0), lambda acc, score: acc + score)
    scores = scores.withColumn(mean_score_col, score_sum / size(fold_scores_col))
    rank_window = Window.partitionBy("search_no").orderBy(
        _SORT_ORDER_BY_METRIC[config.metric](mean_score_col), "trial_no"
    )
    rank = row_number().over(rank_window)
    hyperparameters = (
        element_at(
            lit([getattr(settings, name) for settings in trials.values()]),
            col("trial_no"),
        ).alias(name)
        for name in config.space
    )
    return scores.select(
        "search_no",
        "trial_no",
        *hyperparameters,
        fold_scores_col,
        mean_score_col,
        (rank == 1).alias("is_best"),
    )
