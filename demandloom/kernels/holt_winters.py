"""Holt-Winters smoothing with additive trend and seasonality (Winters, 1960)."""

from itertools import product

import numpy as np

# The grid search tries every combination of these values, then refines the grid around the best one.
_INITIAL_GRID = (0.0, 0.003, 0.01, 0.03, 0.1, 0.2, 0.4, 0.7, 1.0)
_GRID_REFINEMENTS = 3
_REFINEMENT_POINTS = 7
# Maximum number of leading seasons used to fit the initial level, trend and seasonality.
_INITIAL_SEASONS = 52


def forecast(history: np.ndarray, steps: int, period: int) -> np.ndarray:
    """Forecast with the smoothing parameters that minimise one-step squared error. Needs two seasons of history."""
    initial_state = _estimate_initial_state(
        history[: period * _INITIAL_SEASONS], period
    )
    grids = [np.array(_INITIAL_GRID)] * 3
    for _ in range(1 + _GRID_REFINEMENTS):
        candidates = np.array(list(product(*grids))).T
        sse, level, trend, season = _run_smoothing(history, initial_state, *candidates)
        best = np.nanargmin(sse)
        grids = [
            _refine_grid(grid, value) for grid, value in zip(grids, candidates[:, best])
        ]
    horizons = np.arange(1, steps + 1)
    return (
        level[best]
        + horizons * trend[best]
        + season[(len(history) + horizons - 1) % period, best]
    )


def _refine_grid(grid: np.ndarray, value: float) -> np.ndarray:
    i = np.searchsorted(grid, value)
    return np.union1d(
        np.linspace(
            grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)], _REFINEMENT_POINTS
        ),
        [value],
    )


def _estimate_initial_state(
    history: np.ndarray, period: int
) -> tuple[float, float, np.ndarray]:
    """Fit a common slope and one intercept per seasonal position by least squares."""
    time = np.arange(len(history))
    design = np.column_stack([time + 1, np.eye(period)[time % period]])
    coefs = np.linalg.lstsq(design, history, rcond=None)[0]
    return coefs[1:].mean(), coefs[0], coefs[1:] - coefs[1:].mean()


def _run_smoothing(
    history: np.ndarray,
    state: tuple,
    alpha: np.ndarray,
    beta: np.ndarray,
    gamma: np.ndarray,
) -> tuple:
    """Run the recursion for all candidate parameters at once; return their summed squared errors and final states."""
    level = np.full(len(alpha), state[0])
    trend = np.full(len(alpha), state[1])
    season = np.repeat(state[2][:, None], len(alpha), axis=1)
    trend_gain = alpha * beta
    season_gain = (1 - alpha) * gamma
    sse = np.zeros(len(alpha))
    with np.errstate(over="ignore", invalid="ignore"):
        for time, value in enumerate(history):
            seasonal = season[time % len(season)]
            level += trend
            residual = value - level - seasonal
            sse += residual * residual
            level += alpha * residual
            trend += trend_gain * residual
            seasonal += season_gain * residual
    return sse, level, trend, season
