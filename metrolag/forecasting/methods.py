"""Forecasting methods for a single hourly series with daily seasonality.

Each method takes the history and a forecast horizon in hours, and returns its output columns keyed by name.
"""

import numpy as np

DAY = 24
_MAX_HARMONICS = 11

# The lags of the ARIMA factors (1 - c·B^lag): two autoregressive, then two moving-average.
_LAGS = (1, DAY, 1, DAY)
_MAX_COEFFICIENT = 0.99


def mean(history: np.ndarray, hours: int) -> dict:
    """Forecast the historical mean. Used as a fallback for series too short to estimate seasonality."""
    return {"yhat": np.full(hours, history.mean())}


def _evaluate_smoothing_grid(
    history: np.ndarray, alphas: np.ndarray, gamma_ratios: np.ndarray
) -> tuple:
    """Return the sum of squared one-step errors and the final daily profile for each (alpha, gamma ratio) pair.

    The level is smoothed by alpha and the seasonal component by gamma = (1 - alpha) * ratio. Seasonal updates only
    take effect the next day, so a day's errors can be computed from its deviations in one matrix product.
    """
    full_days = history[: len(history) // DAY * DAY].reshape(-1, DAY)
    alpha = alphas[:, None, None]
    lags = np.subtract.outer(np.arange(DAY), np.arange(DAY))
    error_transform = np.eye(DAY) - np.tril(
        alpha * (1 - alpha) ** np.maximum(lags - 1, 0), -1
    )
    initial_profile = full_days.mean(axis=0) - full_days.mean() + full_days[0].mean()
    profiles = np.tile(initial_profile[:, None], (len(alphas), 1, len(gamma_ratios)))
    gamma, loss = (1 - alpha) * gamma_ratios, 0
    for day in np.split(history, range(DAY, len(history), DAY)):
        hours = len(day)
        errors = error_transform[:, :hours, :hours] @ (
            day[:, None] - profiles[:, :hours]
        )
        profiles += alpha * errors.sum(axis=1, keepdims=True)
        profiles[:, :hours] += gamma * errors
        loss += np.square(errors).sum(axis=1)
    return loss, profiles


def holt_winters(history: np.ndarray, hours: int) -> dict:
    """Forecast with additive exponential smoothing and no trend (Winters, 1960), starting from the mean daily profile.

    A coarse-to-fine grid search selects the two smoothing parameters that minimise the one-step error.
    """
    alpha = gamma_ratio = 0.5
    for radius in (0.5, 0.0625):
        grid = np.clip(
            np.add.outer([alpha, gamma_ratio], np.linspace(-radius, radius, 9)), 0, 1
        )
        loss, profiles = _evaluate_smoothing_grid(history, *grid)
        row, column = np.unravel_index(loss.argmin(), loss.shape)
        alpha, gamma_ratio = grid[0, row], grid[1, column]
    return {"yhat": profiles[row, (len(history) + np.arange(hours)) % DAY, column]}


def _lagged(series: np.ndarray, lag: int) -> np.ndarray:
    return np.concatenate([np.zeros(lag), series[:-lag]])


def _apply_lag_factor(series: np.ndarray, coefficient: float, lag: int) -> np.ndarray:
    """Apply the factor (1 - coefficient·B^lag), where B is the one-hour backshift operator."""
    result = series.copy()
    result[lag:] -= coefficient * series[:-lag]
    return result


def _divide(series: np.ndarray, coefficient: float, lag: int) -> np.ndarray:
    """Invert ``_apply_lag_factor`` in O(log n) steps, using 1/(1 - x) = (1 + x)(1 + x²)(1 + x⁴)…"""
    while lag < len(series):
        series = _apply_lag_factor(series, -coefficient, lag)
        coefficient, lag = coefficient**2, lag * 2
    return series


def _apply_arma_filter(
    series: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> np.ndarray:
    for numerator_coef, denominator_coef, lag in zip(numerator, denominator, _LAGS):
        series = _divide(
            _apply_lag_factor(series, numerator_coef, lag), denominator_coef, lag
        )
    return series


def fit_arma(differenced: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit by conditional least squares with damped Newton steps, returning the four coefficients and the residuals."""
    coefficients, damping = np.array([0.2, 0.0, 0.6, 0.6]), 1e-3
    residuals = _apply_arma_filter(differenced, coefficients[:2], coefficients[2:])
    for _ in range(50):
        jacobian = np.array(
            [
                _divide(_lagged(residuals, lag), c, lag)
                for c, lag in zip(coefficients, _LAGS)
            ]
        )
        jacobian[:2] *= -1
        # Freeze any coefficient whose bound is active while updating the others.
        jacobian[
            (np.abs(coefficients) == _MAX_COEFFICIENT)
            & (jacobian @ residuals * coefficients < 0)
        ] = 0
        hessian = jacobian @ jacobian.T
        step = np.linalg.lstsq(
            hessian + damping * np.diag(np.diag(hessian)), -jacobian @ residuals
        )[0]
        if np.abs(step).max() < 1e-4:
            break
        trial = np.clip(coefficients + step, -_MAX_COEFFICIENT, _MAX_COEFFICIENT)
        trial_residuals = _apply_arma_filter(differenced, trial[:2], trial[2:])
        if trial_residuals @ trial_residuals < residuals @ residuals:
            coefficients, residuals, damping = trial, trial_residuals, damping / 10
        else:
            damping = max(damping * 10, 1e-3)
    return coefficients, residuals


def sarima(history: np.ndarray, hours: int) -> dict:
    """Forecast with a seasonal ARIMA of order (1,1,1)(1,1,1) and no constant (Box and Jenkins, 1970)."""
    initial, differenced = np.split(
        _apply_lag_factor(_apply_lag_factor(history, 1, 1), 1, DAY), [DAY + 1]
    )
    coefficients, residuals = fit_arma(differenced)
    extended = _apply_arma_filter(
        np.concatenate([residuals, np.zeros(hours)]), coefficients[2:], coefficients[:2]
    )
    return {
        "yhat": _divide(_divide(np.concatenate([initial, extended]), 1, 1), 1, DAY)[
            -hours:
        ]
    }


def trigonometric(history: np.ndarray, hours: int) -> dict:
    """Forecast with an intercept plus daily Fourier terms, selecting the number of harmonics by AIC."""
    slots = np.arange(len(history) + hours) % DAY
    train_slots = slots[: len(history)]
    angles = (
        np.outer(np.arange(DAY), np.arange(1, _MAX_HARMONICS + 1)) * 2 * np.pi / DAY
    )
    design_matrix = np.hstack(
        [
            np.ones((DAY, 1)),
            np.dstack([np.sin(angles), np.cos(angles)]).reshape(DAY, -1),
        ]
    )
    # The Fourier terms repeat daily, so a weighted fit to the hourly means is equivalent to fitting all rows.
    counts = np.bincount(train_slots)
    means = np.bincount(train_slots, history) / counts
    weights = np.sqrt(counts)
    # In an orthogonal basis each harmonic adds to the previous fit, so one cumulative sum gives all the nested fits.
    basis = np.linalg.qr(design_matrix * weights[:, None]).Q
    fits = (
        np.cumsum(basis * ((means * weights) @ basis), axis=1)[:, 2::2]
        / weights[:, None]
    )
    loss = np.square(history - means[train_slots]).sum() + counts @ np.square(
        fits - means[:, None]
    )
    aic = len(history) * np.log(np.maximum(loss, 1e-9)) + 4 * np.arange(_MAX_HARMONICS)
    best = int(aic.argmin())
    return {"yhat": fits[slots[-hours:], best], "harmonics": best + 1}


METHODS = {
    "holt_winters": holt_winters,
    "sarima": sarima,
    "trigonometric": trigonometric,
}
