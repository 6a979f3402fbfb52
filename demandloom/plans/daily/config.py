"""Configuration and column names for the order line jobs."""

from dataclasses import dataclass
from datetime import date

from demandloom.kernels.boosting import BoostingSettings
from demandloom.kernels.ensembles import ForestSettings
from demandloom.kernels.lstm import LstmSettings
from demandloom.models.search import SearchConfig

WAREHOUSE = "warehouse"
DAY = "target_date"
DEMAND = "demand"
KEY = (WAREHOUSE, DAY)

BOOSTING = BoostingSettings(bins=32)

# Hyperparameter search space. Learning rates are 100 log-spaced values from 0.001 to 1.
SEARCH_SPACE = {
    "learning_rate": [10 ** (-3 + 3 * i / 99) for i in range(100)],
    "tree_cnt": range(50, 300, 10),
    "max_depth": range(3, 11),
    "max_leaves": range(10, 101),
    "min_leaf_rows": range(5, 31),
}


@dataclass(frozen=True)
class DailyConfig:
    """Run configuration for an order line job.

    Attributes:
        first_day: Lines before this day are rejected.
        last_day: Lines after this day are rejected.
        cutoff: First day to forecast.
        backtest_end: Last day of a walk-forward backtest.
        first_month: Start date of the first month that the monthly job forecasts.
        last_month: Start date of the last month that the monthly job forecasts.
        scorable_demand: Minimum demand for a day to be scored. Relative error is unreliable below this threshold.
        baseline_weeks: Number of previous same-weekday observations that the baseline forecast averages.
        large_order: Lines at or above this quantity are excluded from profiles of regular orders.
        lag_weeks: Maximum lookback, in same-weekday observations, for lags, rolling means and smoothing spans.
        ratio_weeks: Number of lags of the ratio of daily to month-to-date demand to use as features.
        boosting: Hyperparameters of the pooled gradient boosting model.
        forest: Hyperparameters of the random forest that is averaged with the boosting model in a blend.
        search: Hyperparameter search whose result overrides ``boosting`` in a tuned run.
        arima_order: The (p, d, q) order of the ARIMA model.
        season_rows: Holt-Winters seasonal period, in rows.
        sequence_rows: Number of previous days in each LSTM input sequence.
        train_share: Fraction of each warehouse's sequences available for LSTM training.
        network: Hyperparameters of the LSTM.
    """

    first_day: date = date(2012, 1, 1)
    last_day: date = date(2016, 12, 31)
    cutoff: date = date(2016, 12, 1)
    backtest_end: date = date(2016, 12, 30)
    first_month: date = date(2016, 1, 1)
    last_month: date = date(2016, 12, 1)
    scorable_demand: int = 1000
    baseline_weeks: int = 4
    large_order: int = 10_000
    lag_weeks: int = 29
    ratio_weeks: int = 7
    boosting: BoostingSettings = BOOSTING
    forest: ForestSettings = ForestSettings(bins=BOOSTING.bins)
    search: SearchConfig = SearchConfig(
        SEARCH_SPACE, draws=50, folds=3, metric="mse", base=BOOSTING
    )
    arima_order: tuple[int, int, int] = (14, 2, 7)
    season_rows: int = 7
    sequence_rows: int = 10
    train_share: float = 0.8
    network: LstmSettings = LstmSettings()


DEFAULTS = DailyConfig()
