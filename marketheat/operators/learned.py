"""The learned forecaster: sparse-changepoint trend plus yearly seasonality.

After Taylor and Letham, *Forecasting at Scale* (2018): a piecewise-linear
trend whose slope may change at candidate points in the first 80% of the
history, plus Fourier terms of the calendar year. Slope changes carry a
Laplace (L1) prior, solved by iteratively reweighted ridge regression, so a
change is only used when the data need it; an exactly linear series is fit
with no change and no seasonality and is continued exactly. The 90%
interval widens with the horizon: residual noise (corrected for the fit's
effective parameters) plus the error growth measured by refitting the
series from a few earlier origins.

Fits run per market inside ``groupBy(key).applyInPandas``: Spark shuffles
each market's monthly points to one Python task, batches move by Arrow, and
NumPy solves a small dense system. A market whose fit raises is reported
with the error instead of stopping the others.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat import config
from marketheat.session import ship_package

Forecaster = Callable[[pd.DataFrame, int], pd.DataFrame]

RESULT_SCHEMA = (
    "_zip string, ds date, yhat double, yhat_lower double, yhat_upper double, is_forecast boolean, status string"
)
HOLDOUT_SCHEMA = (
    "_zip string, ds date, actual double, yhat double, yhat_lower double, yhat_upper double, "
    "abs_pct_error double, status string"
)


SEASONALITY_ORDER = 3  # yearly harmonics; their penalty keeps them small on short series


def _month_number(ds: pd.Series) -> np.ndarray:
    d = pd.to_datetime(ds)
    return (d.dt.year * 12 + d.dt.month - 1).to_numpy(dtype=float)


def _months_to_dates(m: np.ndarray) -> list:
    m = m.astype(int)
    return [pd.Timestamp(year=int(v // 12), month=int(v % 12) + 1, day=1).date() for v in m]


def _design(t: np.ndarray, months: np.ndarray, cps: np.ndarray, order: int) -> np.ndarray:
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - c, 0.0) for c in cps]
    for k in range(1, order + 1):
        ang = 2.0 * np.pi * k * months / 12.0
        cols += [np.sin(ang), np.cos(ang)]
    return np.column_stack(cols)


def _fit(months: np.ndarray, ys: np.ndarray, changepoint_scale: float, seasonality_scale: float, changepoint_every: int) -> dict:
    """Penalised least-squares fit of trend, sparse slope changes and seasonality."""
    n = len(ys)
    span = max(months[-1] - months[0], 1.0)
    t = (months - months[0]) / span
    n_cp = int(0.8 * n) // changepoint_every
    cps = np.quantile(t[: max(1, int(np.floor(0.8 * n)))], np.linspace(0, 1, n_cp + 2)[1:-1]) if n_cp else np.array([])
    X = _design(t, months, cps, SEASONALITY_ORDER)
    p = X.shape[1]
    cp_idx = np.arange(2, 2 + len(cps))
    s_idx = np.arange(2 + len(cps), p)
    base = np.zeros(p)
    base[s_idx] = 1.0 / seasonality_scale**2
    delta_w = np.full(len(cps), 1.0)
    beta = np.zeros(p)
    A = np.eye(p)
    for _ in range(8):
        pen = base.copy()
        pen[cp_idx] = delta_w / (changepoint_scale * np.sqrt(n))
        A = X.T @ X + np.diag(pen) + 1e-12 * np.eye(p)
        beta = np.linalg.solve(A, X.T @ ys)
        delta_w = 1.0 / (np.abs(beta[cp_idx]) + 1e-4) if len(cps) else delta_w
    fit = X @ beta
    # Residual spread corrected for the fit's effective number of parameters
    # (trace of the penalised hat matrix), so flexible fits are not overconfident.
    p_eff = float(np.trace(X @ np.linalg.solve(A, X.T)))
    sigma = float(np.sqrt(np.sum((ys - fit) ** 2) / max(n - p_eff, 1.0)))
    return {"beta": beta, "cps": cps, "origin": months[0], "span": span, "fit": fit, "sigma": sigma}


def _predict(model: dict, months: np.ndarray) -> np.ndarray:
    t = (months - model["origin"]) / model["span"]
    return _design(t, months, model["cps"], SEASONALITY_ORDER) @ model["beta"]


def _horizon_drift(months: np.ndarray, ys: np.ndarray, sigma: float, horizon: int, kw: dict) -> float:
    """Squared error growth per squared month ahead, from rolling-origin refits.

    The series is refitted from a few earlier origins inside the training
    data; the errors of those out-of-sample predictions, beyond the noise
    level, estimate how fast uncertainty grows with the horizon.
    """
    n = len(ys)
    num = den = 0.0
    for back in (horizon, horizon + 3, horizon + 6):
        cut = n - back
        if cut < 12:
            continue
        model = _fit(months[:cut], ys[:cut], **kw)
        ahead = months[cut : cut + horizon]
        err = ys[cut : cut + horizon] - _predict(model, ahead)
        h = ahead - months[cut - 1]
        num += float(np.sum((err**2 - sigma**2) * h**2))
        den += float(np.sum(h**4))
    return max(num / den, 0.0) if den else 0.0


def trend_changepoint_forecaster(
    train: pd.DataFrame,
    periods: int,
    changepoint_scale: float = 0.15,
    seasonality_scale: float = 10.0,
    interval_z: float = config.INTERVAL_Z,
    changepoint_every: int = 4,
    fitted: bool = True,
) -> pd.DataFrame:
    """Fit ``train[ds, y]`` and predict ``periods`` month starts after its last month.

    Returns ``ds, yhat, yhat_lower, yhat_upper, is_forecast``, with the fitted
    series months first when ``fitted``. Future half-widths combine the noise
    level (growing mildly with the horizon) and the error growth measured by
    refitting from earlier origins of the same series.
    """
    train = train.sort_values("ds")
    y = train["y"].to_numpy(dtype=float)
    months = _month_number(train["ds"])
    n = len(y)
    if n < 2:
        raise ValueError("need at least two points")
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    kw = {"changepoint_scale": changepoint_scale, "seasonality_scale": seasonality_scale, "changepoint_every": changepoint_every}
    model = _fit(months, ys, **kw)
    sigma = model["sigma"]
    drift = _horizon_drift(months, ys, sigma, periods, kw)
    future_months = months[-1] + np.arange(1, periods + 1, dtype=float)
    pred = _predict(model, future_months)
    h = np.arange(1, periods + 1, dtype=float)
    half_f = interval_z * np.sqrt(sigma**2 * (1.0 + h / 12.0) + drift * h**2)
    out = []
    if fitted:
        fit = model["fit"]
        half0 = np.full(n, interval_z * sigma)
        out.append(
            pd.DataFrame(
                {"ds": _months_to_dates(months), "yhat": fit, "lo": fit - half0, "hi": fit + half0, "is_forecast": False}
            )
        )
    out.append(
        pd.DataFrame(
            {"ds": _months_to_dates(future_months), "yhat": pred, "lo": pred - half_f, "hi": pred + half_f, "is_forecast": True}
        )
    )
    res = pd.concat(out, ignore_index=True)
    for c in ("yhat", "lo", "hi"):
        res[c] = res[c] * scale
    return res.rename(columns={"lo": "yhat_lower", "hi": "yhat_upper"})


def _status_row(cols: list[str], key: str, status: str) -> pd.DataFrame:
    """A one-row frame naming a skipped market; every other column is NULL."""
    return pd.DataFrame({c: pd.Series([key if c == "_zip" else status if c == "status" else None], dtype=object) for c in cols})


def _forecast_group(model: Forecaster, periods: int, min_history: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf["_zip"].iloc[0]
        if len(pdf) < min_history:
            return _status_row(RESULT_SCHEMA_COLS, key, "short history")
        try:
            res = model(pdf[["ds", "y"]], periods)
        except Exception as err:  # one failed fit must not stop the other markets
            return _status_row(RESULT_SCHEMA_COLS, key, f"failed fit: {type(err).__name__}")
        res = res.assign(_zip=key, status=None)
        return res[RESULT_SCHEMA_COLS]

    return run


RESULT_SCHEMA_COLS = ["_zip", "ds", "yhat", "yhat_lower", "yhat_upper", "is_forecast", "status"]
HOLDOUT_COLS = ["_zip", "ds", "actual", "yhat", "yhat_lower", "yhat_upper", "abs_pct_error", "status"]


def forecast_markets(
    series: DataFrame,
    periods: int = config.FORECAST_PERIODS,
    min_history: int = config.FORECAST_MIN_HISTORY,
    model: Forecaster = trend_changepoint_forecaster,
) -> DataFrame:
    """Per-market forecasts with a ``status`` column: NULL for result rows, else the skip reason."""
    ship_package(series.sparkSession)
    return series.select("_zip", "ds", "y").groupBy("_zip").applyInPandas(
        _forecast_group(model, periods, min_history), RESULT_SCHEMA
    )


def _holdout_group(model: Forecaster, horizon: int, min_history: int, min_plausible: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf["_zip"].iloc[0]
        pdf = pdf.sort_values("ds")
        if len(pdf) < min_history + horizon:
            return _status_row(HOLDOUT_COLS, key, "short history")
        train, test = pdf.iloc[:-horizon], pdf.iloc[-horizon:]
        try:
            res = model(train[["ds", "y"]].reset_index(drop=True), horizon)
        except Exception as err:  # one failed fit must not stop the other markets
            return _status_row(HOLDOUT_COLS, key, f"failed fit: {type(err).__name__}")
        res = res[res["is_forecast"]] if "is_forecast" in res else res
        test = test[test["y"] >= min_plausible].rename(columns={"y": "actual"})
        merged = test[["ds", "actual"]].merge(res[["ds", "yhat", "yhat_lower", "yhat_upper"]], on="ds", how="inner")
        if merged.empty:
            return _status_row(HOLDOUT_COLS, key, "no plausible actual")
        merged["abs_pct_error"] = (merged["actual"] - merged["yhat"]).abs() / merged["actual"]
        merged = merged.assign(_zip=key, status=None)
        return merged[HOLDOUT_COLS]

    return run


def backtest_markets(
    series: DataFrame,
    horizon: int = config.BACKTEST_HORIZON,
    min_history: int = config.BACKTEST_MIN_HISTORY,
    min_plausible: float = config.MIN_PLAUSIBLE_PRICE,
    model: Forecaster = trend_changepoint_forecaster,
) -> DataFrame:
    """Per-market holdout errors with a ``status`` column, as ``forecast_markets``.

    The model sees only the training points, so held-out values cannot affect
    its predictions.
    """
    ship_package(series.sparkSession)
    return series.select("_zip", "ds", "y").groupBy("_zip").applyInPandas(
        _holdout_group(lambda tr, h: model(tr, h), horizon, min_history, min_plausible), HOLDOUT_SCHEMA
    )


def results(df: DataFrame) -> DataFrame:
    """Result rows of a per-market run."""
    return df.where(F.col("status").isNull()).drop("status")


def skipped(df: DataFrame) -> DataFrame:
    """Markets a per-market run skipped, with the reason."""
    return df.where(F.col("status").isNotNull()).select("_zip", F.col("status").alias("reason"))
