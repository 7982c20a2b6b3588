"""Forecasting and backtesting every market's series in parallel.

Two models:

* ``trend_season`` — linear trend plus calendar-month effects, written as
  windowed aggregates (``regr_slope``/``regr_intercept`` per market, mean
  residual per market and calendar month). It runs entirely in the JVM and
  is exactly specified, so its output can be checked against SQL.
* a learned model (see ``marketheat.operators.learned``) — piecewise-linear
  trend with sparse slope changes plus yearly Fourier seasonality, fitted per
  market in ``applyInPandas``. Any forecaster with the same signature can be
  plugged in.

Series reach the per-market shuffle already reduced to one point per month,
so a group holds at most the months of one market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat import config
from marketheat.operators.quantiles import exact_quantiles
from marketheat.operators.series import month_index
from marketheat.session import materialize

FORECAST_COLUMNS = ["_zip", "ds", "yhat", "yhat_lower", "yhat_upper", "is_forecast"]
BACKTEST_COLUMNS = ["_zip", "ds", "actual", "yhat", "yhat_lower", "yhat_upper", "abs_pct_error"]


def _fit_columns(s: DataFrame, key: str, train) -> DataFrame:
    """Per-point columns of the trend and month-effect fit over the ``train`` points.

    Every statistic is a window aggregate over the market (or market and
    calendar month) restricted to training points by a condition, so the
    held-out points ride along without affecting the fit, and the whole fit
    is one pass over data already partitioned by market.
    """
    w = Window.partitionBy(key)
    yt = F.when(train, F.col("y"))
    s = s.withColumn("_t", month_index(F.col("ds"), F.min(F.when(train, F.col("ds"))).over(w)).cast("double"))
    tt = F.when(train, F.col("_t"))
    s = s.withColumn("_a", F.regr_intercept(yt, tt).over(w)).withColumn("_b", F.regr_slope(yt, tt).over(w))
    s = s.withColumn("_m", F.month("ds"))
    resid = F.when(train, F.col("y") - F.col("_a") - F.col("_b") * F.col("_t"))
    s = s.withColumn("_s", F.avg(resid).over(Window.partitionBy(key, "_m")))
    s = s.withColumn("_fit", F.col("_a") + F.col("_b") * F.col("_t") + F.col("_s"))
    s = s.withColumn("_sd", F.stddev_samp(F.when(train, F.col("y") - F.col("_fit"))).over(w))
    s = s.withColumn("_last", F.max(F.when(train, F.col("ds"))).over(w))
    s = s.withColumn("_tlast", F.max(tt).over(w))
    return s.withColumn("_effects", F.map_from_entries(F.collect_set(F.when(train, F.struct("_m", "_s"))).over(w)))


def _predicted(t: F.Column, month: F.Column) -> F.Column:
    eff = F.coalesce(F.try_element_at(F.col("_effects"), month), F.lit(0.0))
    return F.col("_a") + F.col("_b") * t + eff


def _half(z: float, h: F.Column) -> F.Column:
    return F.lit(z) * F.col("_sd") * F.sqrt(1.0 + h / 12.0)


def _row(key: str, ds: F.Column, yhat: F.Column, half: F.Column, future: bool) -> F.Column:
    return F.struct(
        F.col(key).alias(key),
        ds.alias("ds"),
        yhat.alias("yhat"),
        (yhat - half).alias("yhat_lower"),
        (yhat + half).alias("yhat_upper"),
        F.lit(future).alias("is_forecast"),
    )


def trend_season_forecast(
    series: DataFrame,
    periods: int = config.FORECAST_PERIODS,
    min_history: int = config.FORECAST_MIN_HISTORY,
    z: float = config.INTERVAL_Z,
    key: str = "_zip",
) -> DataFrame:
    """Fitted rows of every series month plus ``periods`` future months per market.

    ``yhat = a + b*t + s_month``; the half-width is ``z * sd * sqrt(1 + h/12)``
    with ``h`` months past the last series month (0 for fitted rows). The
    market's last point also emits its future months, so fitted and future
    rows come from one pass.
    """
    w = Window.partitionBy(key)
    s = series.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= min_history)
    s = _fit_columns(s, key, F.lit(True))
    fitted = _row(key, F.col("ds"), F.col("_fit"), _half(z, F.lit(0.0)), False)

    def future(h):
        ds = F.add_months(F.col("_last"), h)
        return _row(key, ds, _predicted(F.col("_tlast") + h, F.month(ds)), _half(z, h.cast("double")), True)

    ahead = F.transform(F.sequence(F.lit(1), F.lit(periods)), future)
    out = F.when(F.col("ds") == F.col("_last"), F.concat(F.array(fitted), ahead)).otherwise(F.array(fitted))
    return s.select(F.inline(out))


def split_train_test(series: DataFrame, horizon: int, min_history: int, key: str = "_zip") -> DataFrame:
    """Series of markets long enough to backtest, with ``is_test`` on the last points."""
    w = Window.partitionBy(key)
    back = Window.partitionBy(key).orderBy(F.col("ds").desc())
    out = series.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= min_history + horizon)
    return out.withColumn("is_test", F.row_number().over(back) <= horizon).drop("_n")


def score_holdout(test: DataFrame, predicted: DataFrame, min_plausible: float = config.MIN_PLAUSIBLE_PRICE, key: str = "_zip") -> DataFrame:
    """Pair held-out actuals with predictions for their month; drop implausible actuals."""
    actual = test.select(key, "ds", F.col("y").alias("actual")).where(F.col("actual") >= min_plausible)
    pairs = actual.join(predicted.select(key, "ds", "yhat", "yhat_lower", "yhat_upper"), on=[key, "ds"], how="inner")
    err = F.abs(F.col("actual") - F.col("yhat")) / F.col("actual")
    return pairs.select(key, "ds", "actual", "yhat", "yhat_lower", "yhat_upper", err.alias("abs_pct_error"))


def trend_season_backtest(
    series: DataFrame,
    horizon: int = config.BACKTEST_HORIZON,
    min_history: int = config.BACKTEST_MIN_HISTORY,
    min_plausible: float = config.MIN_PLAUSIBLE_PRICE,
    z: float = config.INTERVAL_Z,
    key: str = "_zip",
) -> DataFrame:
    """Fit on all but each market's last ``horizon`` points and score those points.

    Predictions cover the ``horizon`` calendar months after the last training
    month, so with gaps some held-out points find no prediction and drop out.
    The fit only aggregates training points, so held-out values cannot
    affect it; each held-out point is predicted in place, without a join.
    """
    split = split_train_test(series, horizon, min_history, key)
    s = _fit_columns(split, key, ~F.col("is_test"))
    h = F.col("_t") - F.col("_tlast")
    s = s.where(F.col("is_test") & (h >= 1) & (h <= horizon) & (F.col("y") >= min_plausible))
    yhat = _predicted(F.col("_t"), F.col("_m"))
    half = _half(z, h)
    return s.select(
        key,
        "ds",
        F.col("y").alias("actual"),
        yhat.alias("yhat"),
        (yhat - half).alias("yhat_lower"),
        (yhat + half).alias("yhat_upper"),
        (F.abs(F.col("y") - yhat) / F.col("y")).alias("abs_pct_error"),
    )


def mape_summary(backtest: DataFrame, key: str = "_zip") -> DataFrame:
    """Per market: mean absolute percentage error, months tested, best first."""
    out = backtest.groupBy(key).agg(
        F.avg("abs_pct_error").alias("mape"), F.count("abs_pct_error").alias("months_tested")
    )
    out = out.withColumn("mape_pct", F.col("mape") * 100.0)
    return out.orderBy(F.col("mape_pct").asc(), F.col(key).asc())


def backtest_overview(summary: DataFrame, key: str = "_zip") -> DataFrame:
    """Markets tested, median MAPE (not rounded first) and the worst market."""
    summary = materialize(summary)
    worst = F.min(F.struct((-F.col("mape_pct")).alias("neg"), F.col(key).alias("k")))
    median = exact_quantiles(summary, ["mape_pct"], [0.5]).first()["mape_pct"][0]
    return summary.agg(
        F.count(F.lit(1)).alias("markets_tested"),
        F.lit(median).cast("double").alias("median_mape_pct"),
        worst.getField("k").alias("worst_zip"),
        (-worst.getField("neg")).alias("worst_mape_pct"),
    )


def projected_change(forecast: DataFrame, key: str = "_zip") -> DataFrame:
    """Last future ``yhat`` against the last fitted ``yhat``, per market with both."""
    fitted = F.max(F.when(~F.col("is_forecast"), F.struct("ds", "yhat")))
    future = F.max(F.when(F.col("is_forecast"), F.struct("ds", "yhat")))
    per = forecast.groupBy(key).agg(fitted.alias("_c"), future.alias("_p"))
    per = per.where(F.col("_c").isNotNull() & F.col("_p").isNotNull())
    cur, proj = F.col("_c").getField("yhat"), F.col("_p").getField("yhat")
    return per.select(
        key,
        cur.alias("current_price"),
        proj.alias("projected_price"),
        (proj - cur).alias("change"),
        F.try_divide(proj - cur, F.when(cur != 0, cur)).alias("change_pct"),
    )


def label_forecasts(forecast: DataFrame, scores: DataFrame, key: str = "_zip", name: str = "zip_name") -> DataFrame:
    """Forecast rows with a display label (key and name) and a Historical/Forecast tag."""
    names = scores.where(F.col("heat_score").isNotNull()).select(key, F.col(name).alias("_name"))
    joined = forecast.join(names, on=key, how="left")
    label = F.when(F.coalesce(F.col("_name"), F.lit("")) == "", F.col(key)).otherwise(
        F.concat(F.col(key), F.lit("  "), F.col("_name"))
    )
    kind = F.when(F.col("is_forecast"), F.lit("Forecast")).otherwise(F.lit("Historical"))
    return joined.select(*forecast.columns, label.alias("label"), kind.alias("kind"))


def forecast_pivot(forecast: DataFrame, markets: list[str], key: str = "_zip") -> DataFrame:
    """Future ``yhat`` as a month-by-market matrix, one column per chosen market.

    The market list is given (a short pick list), so the pivot values are
    explicit and Spark plans a single aggregation without first scanning for
    distinct keys.
    """
    future = forecast.where(F.col("is_forecast")).where(F.col(key).isin(list(markets)))
    return future.groupBy("ds").pivot(key, list(markets)).agg(F.first("yhat")).orderBy("ds")
