"""Forecasting and backtesting jobs.

Markets are chosen first (the hottest by score, or all), the panel is
reduced to monthly series and semi-joined to the chosen keys before any
per-market work, then all markets are fitted in parallel on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat import config
from marketheat.operators import forecasting, learned, reports
from marketheat.operators.series import holdout_split as split_points
from marketheat.operators.series import monthly_series, point_counts
from marketheat.plans import inputs, mining
from marketheat.session import materialize, run_folder
from marketheat.sources.sinks import write_table


def top_keys(scores: DataFrame, n: int = config.FORECAST_MARKETS) -> DataFrame:
    """Keys of the ``n`` hottest markets (ties to the smaller key)."""
    scored = scores.where(F.col("heat_score").isNotNull())
    return scored.orderBy(F.col("heat_score").desc(), "_zip").limit(n).select("_zip")


def restrict_to(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of the chosen markets; the key list is at most a top-n, so it is broadcast."""
    return df.join(F.broadcast(keys), on="_zip", how="left_semi")


def history_of_top(spark: SparkSession, data_dir: str, n: int = config.FORECAST_MARKETS) -> DataFrame:
    """Every panel row of the ``n`` hottest markets, repeats included."""
    rows = inputs.zip_rows(spark, data_dir)
    return restrict_to(rows, top_keys(mining.zip_scores_unclustered(spark, data_dir), n))


def price_series(spark: SparkSession, data_dir: str, metric: str = "median_listing_price", top: int | None = config.FORECAST_MARKETS, scores: DataFrame | None = None) -> DataFrame:
    """Monthly series of ``metric`` for the hottest ``top`` markets (all when None)."""
    rows = inputs.zip_rows(spark, data_dir)
    if top is not None:
        scores = scores if scores is not None else mining.zip_scores_unclustered(spark, data_dir)
        rows = restrict_to(rows, top_keys(scores, top))
    return monthly_series(rows, metric)


def trend_season_forecast(spark: SparkSession, data_dir: str, scores: DataFrame | None = None, periods: int = config.FORECAST_PERIODS) -> DataFrame:
    """Exact trend and month-effect forecasts of the hottest markets."""
    return forecasting.trend_season_forecast(price_series(spark, data_dir, scores=scores), periods)


def trend_season_backtest(spark: SparkSession, data_dir: str, top: int | None = config.FORECAST_MARKETS) -> DataFrame:
    return forecasting.trend_season_backtest(price_series(spark, data_dir, top=top))


def skipped_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested backtest markets with no result row, and why."""
    scores = mining.zip_scores_unclustered(spark, data_dir)
    keys = top_keys(scores)
    series = price_series(spark, data_dir, scores=scores)
    results = forecasting.trend_season_backtest(series).select("_zip").distinct()
    counts = point_counts(series)
    missing = keys.join(results, on="_zip", how="left_anti").join(counts, on="_zip", how="left")
    need = config.BACKTEST_MIN_HISTORY + config.BACKTEST_HORIZON
    reason = F.when(F.coalesce(F.col("points"), F.lit(0)) < need, F.lit("short history")).otherwise(
        F.lit("no plausible actual")
    )
    return missing.select("_zip", reason.alias("reason"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_points(price_series(spark, data_dir, top=None), config.BACKTEST_HORIZON, config.BACKTEST_MIN_HISTORY)


def mape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest errors per market over every market, best first."""
    return forecasting.mape_summary(trend_season_backtest(spark, data_dir, top=None))


def backtest_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.backtest_overview(mape_summary(spark, data_dir))


def projected_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.projected_change(trend_season_forecast(spark, data_dir))


def label_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = mining.zip_scores_unclustered(spark, data_dir)
    return forecasting.label_forecasts(trend_season_forecast(spark, data_dir, scores=scores), scores)


def hot_markets_outlook(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The hottest markets with their projected 12-month price change."""
    scores = mining.zip_scores_unclustered(spark, data_dir)
    top = reports.top_markets(scores, n)
    change = forecasting.projected_change(trend_season_forecast(spark, data_dir, scores=scores))
    out = top.join(change, on="_zip", how="left")
    return out.select("rank", "_zip", "label", "heat_score", "current_price", "projected_price", "change_pct").orderBy("rank")


def _store(run: DataFrame, out: str | None, name: str) -> tuple[DataFrame, DataFrame]:
    """Stored result rows and skipped markets of a per-market run, under ``out`` or a new folder.

    The run is materialised once, so the Python fits run a single time for
    both outputs.
    """
    run = materialize(run)
    out = out or run_folder(run.sparkSession, name)
    return write_table(learned.results(run), f"{out}/{name}"), write_table(learned.skipped(run), f"{out}/skipped_markets")


def _learned_forecast(series: DataFrame, out: str | None, periods: int, min_history: int) -> tuple[DataFrame, DataFrame]:
    return _store(learned.forecast_markets(series, periods, min_history), out, "forecasts")


def forecast_top_markets(spark: SparkSession, data_dir: str, out: str | None = None, scores: DataFrame | None = None) -> DataFrame:
    """Learned 12-month forecasts with 90% intervals for the 30 hottest markets."""
    return _learned_forecast(price_series(spark, data_dir, scores=scores), out, config.FORECAST_PERIODS, config.FORECAST_MIN_HISTORY)[0]


def forecast_all_markets(spark: SparkSession, data_dir: str, metric: str = "median_listing_price", out: str | None = None) -> DataFrame:
    """Learned forecasts of any panel metric for every market."""
    series = price_series(spark, data_dir, metric=metric, top=None)
    return _learned_forecast(series, out, config.FORECAST_PERIODS, config.FORECAST_MIN_HISTORY)[0]


def _learned_backtest(series: DataFrame, out: str | None) -> tuple[DataFrame, DataFrame]:
    return _store(learned.backtest_markets(series), out, "backtest")


def backtest_top_markets(spark: SparkSession, data_dir: str, out: str | None = None, scores: DataFrame | None = None) -> DataFrame:
    """Learned-model holdout errors of the 30 hottest markets' last six months."""
    return _learned_backtest(price_series(spark, data_dir, scores=scores), out)[0]


def backtest_all_markets(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return _learned_backtest(price_series(spark, data_dir, top=None), out)[0]


def forecast_pivot(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Future prices of the ``n`` hottest forecast markets as a month-by-market table."""
    scores = mining.zip_scores_unclustered(spark, data_dir)
    fc = trend_season_forecast(spark, data_dir, scores=scores)
    keys = [r["_zip"] for r in reports.top_markets(scores, n).select("_zip").collect()]
    return forecasting.forecast_pivot(fc, keys)
