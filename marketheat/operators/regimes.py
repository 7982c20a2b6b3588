"""Phases of steady growth: the best division of a price series into straight lines.

The division that costs least is found exactly, by dynamic programming over
the end of the last phase. A phase never costs less than two phases over the
same points, the penalty aside. So a start that is already dearer than the
best division up to some later point stays dearer, and is dropped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from marketheat.session import ship_package


def line_costs(sums: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """Squared residuals of the least-squares lines over the points from each start to before ``end``.

    ``sums`` holds the running sums of 1, x, y, xx, xy and yy.
    """
    n, x, y, xx, xy, yy = (sums[end] - sums[starts]).T
    return np.maximum(yy - y * y / n - (xy - x * y / n) ** 2 / (xx - x * x / n), 0)


def best_phases(x: np.ndarray, y: np.ndarray, min_points: int, penalty: float) -> list[tuple[int, int]]:
    """First point and end of each phase of the cheapest division; none if the series is too short."""
    x, y = x - x.mean(), y - y.mean()
    sums = np.vstack([np.zeros(6), np.cumsum(np.stack([np.ones_like(x), x, y, x * x, x * y, y * y], axis=1), axis=0)])
    total, last_start = np.full(len(x) + 1, np.inf), np.zeros(len(x) + 1, int)
    total[0] = 0
    starts = np.array([0])
    dropped_from = np.full(len(x) + 1, len(x) + 1)  # the end from which a start is no longer needed
    for end in range(min_points, len(x) + 1):
        if np.isfinite(total[end - min_points]) and end > min_points:
            starts = np.append(starts, end - min_points)
        starts = starts[dropped_from[starts] > end]
        costs = total[starts] + line_costs(sums, starts, end)
        best = costs.argmin()
        total[end], last_start[end] = costs[best] + penalty, starts[best]
        dear = starts[costs > total[end] + 1e-9]
        # The later point can start a phase only once that has enough points.
        dropped_from[dear] = np.minimum(dropped_from[dear], end + min_points)
    phases, end = [], len(x)
    while end >= min_points:
        phases.append((int(last_start[end]), end))
        end = last_start[end]
    return phases[::-1]


def growth_phases(prices: DataFrame, min_points: int = 6, penalty: float = 0.02) -> DataFrame:
    """``_zip, phase, start_ds, end_ds, points, monthly_growth`` of the monthly prices ``_zip, ds, y``.

    Each market's log prices are divided into phases of at least
    ``min_points`` points with a line of their own, so that the squared
    residuals plus ``penalty`` for each phase are least. Missing months leave
    gaps in time, not in phases. Prices must be above 0, one a month. Markets
    with too few points give no rows.
    """

    def phases(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        months = pd.to_datetime(pdf["ds"])
        x = (months.dt.year * 12 + months.dt.month).to_numpy(float)
        y = np.log(pdf["y"].to_numpy(float))
        found = best_phases(x, y, min_points, penalty)
        dates = pdf["ds"].to_numpy(object)
        return pd.DataFrame(
            {
                "_zip": pdf["_zip"].iloc[0],
                "phase": range(1, len(found) + 1),
                # Of dates even without a phase: an empty list would become numbers.
                "start_ds": dates[np.array([a for a, _ in found], int)],
                "end_ds": dates[np.array([b - 1 for _, b in found], int)],
                "points": [b - a for a, b in found],
                "monthly_growth": [np.expm1(np.polyfit(x[a:b] - x[a], y[a:b], 1)[0]) for a, b in found],
            }
        )

    ship_package(prices.sparkSession)
    schema = "_zip string, phase int, start_ds date, end_ds date, points bigint, monthly_growth double"
    return prices.select("_zip", "ds", "y").groupBy("_zip").applyInPandas(phases, schema)
