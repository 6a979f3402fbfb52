"""ARIMA without a constant term, estimated by two-stage regression (Hannan and Rissanen, 1982)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Singular values below this fraction of the largest are treated as rounding noise.
_LSTSQ_RCOND = 1e-9


def forecast(
    history: np.ndarray, steps: int, order: tuple[int, int, int]
) -> np.ndarray:
    """Fit ARIMA(p, d, q) to ``history`` and forecast the next ``steps`` values."""
    p, d, q = order
    diffs = np.diff(history, d)
    innovations = _estimate_innovations(
        history, min(2 * (p + d + q), len(history) // 8)
    )[d:]

    # Regress the differenced series, minus the current innovation, on lagged differences and innovations.
    start = max(p, q)
    regressors = np.hstack(
        [_build_lag_matrix(diffs, p, start), _build_lag_matrix(innovations, q, start)]
    )
    coefficients = _fit_least_squares(regressors, (diffs - innovations)[start:])
    ar = _stabilize_ar_coefficients(coefficients[:p])
    ma = coefficients[p:]

    num_observed = len(diffs)
    diffs = np.append(diffs, np.zeros(steps))
    innovations = np.append(innovations, np.zeros(steps))
    for t in range(num_observed, num_observed + steps):
        diffs[t] = ar @ diffs[t - p : t][::-1] + ma @ innovations[t - q : t][::-1]
    predictions = diffs[num_observed:]
    for diff_order in reversed(range(d)):
        predictions = np.diff(history, diff_order)[-1] + np.cumsum(predictions)
    return predictions


def _estimate_innovations(history: np.ndarray, ar_order: int) -> np.ndarray:
    """Estimate the unobserved innovations as the one-step residuals of a high-order autoregression."""
    regressors = _build_lag_matrix(history, ar_order, ar_order)
    target = history[ar_order:]
    regressors = regressors - regressors.mean(axis=0)
    target = target - target.mean()
    return np.append(
        np.zeros(ar_order), target - regressors @ _fit_least_squares(regressors, target)
    )


def _build_lag_matrix(series: np.ndarray, num_lags: int, start: int) -> np.ndarray:
    """Return lags 1 to ``num_lags`` of each value from index ``start`` onward."""
    return sliding_window_view(series, num_lags)[start - num_lags : -1, ::-1]


def _fit_least_squares(regressors: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(regressors, target, rcond=_LSTSQ_RCOND)[0]


def _stabilize_ar_coefficients(ar: np.ndarray) -> np.ndarray:
    """Rescale the coefficients so that no characteristic root lies outside the unit circle, to avoid explosive forecasts."""
    max_modulus = np.abs(np.roots(np.append(1, -ar))).max(initial=1)
    return ar / max_modulus ** np.arange(1, len(ar) + 1)
