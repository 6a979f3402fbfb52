"""Configuration and column names for the weekly jobs."""

from dataclasses import dataclass
from datetime import date

from demandloom.kernels.boosting import BoostingSettings
from demandloom.kernels.ensembles import ForestSettings
from demandloom.models.search import SearchConfig

STORE = "store"
WEEK = "week_date"
SALES = "weekly_sales"
SERIES = (STORE, "dept")
KEY = (*SERIES, WEEK)

# The previous week's sales are not yet available at forecast time, so lags start at an offset of two rows.
FIRST_LAG = 2

# Hyperparameter search space.
SEARCH_SPACE = {
    "tree_cnt": range(50, 500, 50),
    "learning_rate": (0.01, 0.1, 0.2, 0.3),
    "max_depth": range(3, 10),
    "row_share": (0.5, 0.6, 0.7, 0.8, 0.9),
    "column_share": (0.5, 0.6, 0.7, 0.8, 0.9),
}


@dataclass(frozen=True)
class WeeklyConfig:
    """Configuration for a single run of a weekly job.

    Attributes:
        cutoff: Start date of the holdout period.
        lag_weeks: Maximum sales lag, in rows. This many rows are dropped from the start of each series.
        last_week: Last week of sales used for training when forecasting future weeks.
        horizon_weeks: Number of weeks to forecast after ``last_week``.
        boosting: Hyperparameters for the base model.
        forest: Hyperparameters for the random forest that is averaged with the base model in a blend.
        search: Hyperparameter search configuration for a tuned run.
        selected_inputs: Number of features selected for a tuned model.
    """

    cutoff: date = date(2012, 10, 1)
    lag_weeks: int = 13
    last_week: date = date(2012, 10, 26)
    horizon_weeks: int = 39
    boosting: BoostingSettings = BoostingSettings(
        max_depth=8, max_leaves=128, min_leaf_rows=10, bins=128
    )
    forest: ForestSettings = ForestSettings()
    search: SearchConfig = SearchConfig(SEARCH_SPACE, draws=10, folds=5, metric="r2")
    selected_inputs: int = 15

    @property
    def lags(self) -> range:
        """Row offsets of the sales lag features."""
        if self.lag_weeks < FIRST_LAG:
            raise ValueError(
                f"lag_weeks must be at least {FIRST_LAG}, not {self.lag_weeks}"
            )
        return range(FIRST_LAG, self.lag_weeks + 1)


DEFAULTS = WeeklyConfig()
