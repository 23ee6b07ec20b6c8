"""Black-Scholes pricing of European options without dividends. Uses NumPy because Spark has no ``erf`` function."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

RISK_FREE_RATE = 0.065
MIN_VOLATILITY = 0.01
MAX_VOLATILITY = 5.0
_MAX_ITERATIONS = 64
_CONVERGENCE_TOLERANCE = 1e-13

# The normal CDF is tabulated on a uniform grid. Outside the grid it is 0 or 1 to machine precision.
_REACH = 39
_POINTS_PER_UNIT = 256
_SERIES_TERMS = 9


def _normal_density(x: np.ndarray) -> np.ndarray:
    return np.exp(-x * x / 2) / math.sqrt(2 * math.pi)


_GRID_POINTS = (
    np.arange(-_REACH * _POINTS_PER_UNIT, _REACH * _POINTS_PER_UNIT + 1)
    / _POINTS_PER_UNIT
)
_CDF_TABLE = np.array([math.erfc(-point / math.sqrt(2)) / 2 for point in _GRID_POINTS])


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Evaluate the standard normal CDF using a Taylor series around the nearest grid point."""
    x = x.clip(-_REACH, _REACH)
    nearest_idx = np.rint((np.nan_to_num(x) + _REACH) * _POINTS_PER_UNIT).astype(int)
    point = _GRID_POINTS[nearest_idx]
    dx = x - point
    prev_term, term, series = 0.0, 1.0, 1.0
    for n in range(1, _SERIES_TERMS):
        prev_term, term = term, -dx * (point * term + dx * prev_term) / n
        series = series + term / (n + 1)
    return _CDF_TABLE[nearest_idx] + _normal_density(point) * dx * series


def _d1(
    spot: np.ndarray, strike: np.ndarray, years: np.ndarray, std_dev: np.ndarray
) -> np.ndarray:
    return (np.log(spot / strike) + RISK_FREE_RATE * years) / std_dev + std_dev / 2


def value(
    is_call: np.ndarray,
    spot: np.ndarray,
    strike: np.ndarray,
    years: np.ndarray,
    volatility: np.ndarray,
):
    """Compute the Black-Scholes price of each option."""
    sign = np.where(is_call, 1.0, -1.0)
    std_dev = volatility * np.sqrt(years)
    d1 = _d1(spot, strike, years, std_dev)
    discounted_strike = strike * np.exp(-RISK_FREE_RATE * years)
    return sign * (
        spot * normal_cdf(sign * d1)
        - discounted_strike * normal_cdf(sign * (d1 - std_dev))
    )


def solve_volatility(
    is_call: np.ndarray,
    spot: np.ndarray,
    strike: np.ndarray,
    years: np.ndarray,
    price: np.ndarray,
):
    """Solve for each option's implied volatility at ``price``; NaN where there is no solution in range.

    Uses Newton-Raphson, falling back to bisection when a step leaves the bracket or does not shrink fast enough.
    """

    def pricing_error(idx: np.ndarray, volatility: np.ndarray | float) -> np.ndarray:
        return (
            value(is_call[idx], spot[idx], strike[idx], years[idx], volatility)
            - price[idx]
        )

    idx = np.flatnonzero((spot > 0) & (years > 0))
    idx = idx[
        (pricing_error(idx, MIN_VOLATILITY) < 0)
        & (pricing_error(idx, MAX_VOLATILITY) > 0)
    ]
    implied_vol = np.full(len(price), np.nan)
    low, high, guess, step_size = (
        np.full(len(idx), initial)
        for initial in (MIN_VOLATILITY, MAX_VOLATILITY, 0.5, np.inf)
    )
    for _ in range(_MAX_ITERATIONS):
        error = pricing_error(idx, guess)
        sqrt_t = np.sqrt(years[idx])
        low, high = np.where(error < 0, guess, low), np.where(error < 0, high, guess)
        vega = (
            spot[idx]
            * sqrt_t
            * _normal_density(_d1(spot[idx], strike[idx], years[idx], guess * sqrt_t))
        )
        with np.errstate(all="ignore"):
            newton_guess = guess - error / vega
        use_newton = (
            (low <= newton_guess)
            & (newton_guess <= high)
            & (np.abs(newton_guess - guess) <= step_size / 2)
        )
        implied_vol[idx] = np.where(use_newton, newton_guess, (low + high) / 2)
        step_size = np.abs(implied_vol[idx] - guess)
        idx, low, high, step_size = (
            arr[step_size > _CONVERGENCE_TOLERANCE]
            for arr in (idx, low, high, step_size)
        )
        guess = implied_vol[idx]
        if not len(idx):
            break
    return implied_vol


def _apply_option_udf(func, input_column: str) -> Column:
    def apply(
        side: pd.Series,
        spot: pd.Series,
        strike: pd.Series,
        years: pd.Series,
        price_or_vol: pd.Series,
    ) -> pd.Series:
        arrays = (
            column.to_numpy(dtype=float)
            for column in (spot, strike, years, price_or_vol)
        )
        return pd.Series(func((side == "CE").to_numpy(), *arrays))

    return F.pandas_udf(apply, "DOUBLE")(
        "side", "spot", "strike", "years", input_column
    )


def implied_volatility(price: str) -> Column:
    """Compute implied volatility from column ``price``. Requires ``side``, ``spot``, ``strike`` and ``years`` columns."""
    return _apply_option_udf(solve_volatility, price)


def option_value(volatility: str) -> Column:
    """Compute the option price from column ``volatility``. Requires ``side``, ``spot``, ``strike`` and ``years`` columns."""
    return _apply_option_udf(value, volatility)
