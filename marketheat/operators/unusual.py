"""Months that fit neither the trend nor the season of their own market.

A series is split into a smooth trend and yearly month effects by medians
and locally weighted lines. A value far from both gets no weight, so an odd
month hardly shifts what is expected of it or of its neighbours.
"""

from __future__ import annotations

import warnings

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from marketheat.session import ship_package

YEAR = 12
ROUNDS = 3
NORMAL = 1.4826  # median deviation times this estimates a standard deviation
_OUTLYING = 6  # median deviations from which on a value has no weight


def _windows(a: np.ndarray, reach: int) -> np.ndarray:
    """For each place the values up to ``reach`` places away, missing ones beyond the ends."""
    return sliding_window_view(np.pad(a, reach, constant_values=np.nan), 2 * reach + 1)


def running_median(a: np.ndarray, reach: int) -> np.ndarray:
    """Medians of what is near each place; between places without any value near, interpolated."""
    out = np.nanmedian(_windows(a, reach), axis=1)
    there = np.isfinite(out)
    return np.interp(np.arange(len(a)), np.flatnonzero(there), out[there]) if there.any() else np.zeros(len(a))


def local_lines(a: np.ndarray, weights: np.ndarray, reach: int = YEAR) -> np.ndarray:
    """At each place the value of a line fitted to what is near, nearer values weighing more; missing where all weights are 0."""
    x = np.arange(-reach, reach + 1) / (reach + 1)
    w = np.nan_to_num(_windows(np.where(np.isfinite(a), weights, 0), reach)) * (1 - np.abs(x) ** 3) ** 3
    y = np.nan_to_num(_windows(a, reach))
    total = w.sum(1)
    with np.errstate(invalid="ignore", divide="ignore"):
        mean_x, mean_y = (w * x).sum(1) / total, (w * y).sum(1) / total
        off = x - mean_x[:, None]
        spread = (w * off**2).sum(1)
        slope = np.where(spread > 1e-6 * total, (w * off * (y - mean_y[:, None])).sum(1) / spread, 0)
        return mean_y - slope * mean_x


def expected_values(y: np.ndarray, month: np.ndarray) -> np.ndarray:
    """What trend and season give for each month; ``y`` has a place for every calendar month, missing ones as NaN.

    The growth over twelve months has no season in it, so its running median
    gives a rough trend. Month effects are medians over the years of what
    that trend leaves, and local lines follow the rest.
    """
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", RuntimeWarning)  # medians of nothing but missing values
        growth = running_median(np.pad(y[YEAR:] - y[:-YEAR], YEAR // 2, constant_values=np.nan), YEAR) / YEAR
        trend = np.concatenate([[0], np.cumsum(growth[:-1])])
        tiny = 1e-12 * np.nanmedian(np.abs(y))
        for _ in range(ROUNDS):
            effects = np.array([np.nanmedian((y - trend)[month == m]) if (month == m).any() else np.nan for m in range(1, YEAR + 1)])
            season = effects[month - 1]
            rest = y - trend - season
            off = rest - running_median(rest, YEAR // 2)
            weights = np.clip(1 - (off / (_OUTLYING * np.nanmedian(np.abs(off)) + tiny)) ** 2, 0, None) ** 2
            step = local_lines(rest, weights)
            trend = trend + np.where(np.isfinite(step), step, running_median(rest, YEAR // 2))
    return trend + season


def unusual_months(series: DataFrame, min_points: int = 24, limit: float = 4.0, share: float = 0.01) -> DataFrame:
    """``_zip, ds, value, expected, unusual`` of the monthly series ``_zip, ds, y``, one value a month.

    A month is unusual if it is further from its expected value than
    ``limit`` standard deviations of its market, estimated from the median
    deviation, and than ``share`` of the expected value. Markets with fewer
    than ``min_points`` values have null ``expected`` and ``unusual``.
    """

    def judged(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        value = pdf["y"].to_numpy(float)
        out = pd.DataFrame({"_zip": pdf["_zip"], "ds": pdf["ds"], "value": value, "expected": None, "unusual": None})
        if len(pdf) >= min_points:
            ds = pd.to_datetime(pdf["ds"])
            number = (ds.dt.year * YEAR + ds.dt.month - 1).to_numpy()
            every = np.arange(number[0], number[-1] + 1)
            y = np.full(len(every), np.nan)
            y[number - number[0]] = value
            expected = expected_values(y, every % YEAR + 1)[number - number[0]]
            off = np.abs(value - expected)
            out["expected"] = expected
            out["unusual"] = (off > limit * NORMAL * np.median(off)) & (off > share * np.abs(expected))
        return out

    ship_package(series.sparkSession)
    return series.select("_zip", "ds", "y").groupBy("_zip").applyInPandas(judged, "_zip string, ds date, value double, expected double, unusual boolean")
