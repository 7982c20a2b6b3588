"""Studies that put the heat score, sales, prices and people of the same places side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat import config
from marketheat.functions.columns import safe_ratio
from marketheat.operators import forecasting, learned, series
from marketheat.operators.history import backfill_snapshots
from marketheat.operators.quantiles import exact_quantiles
from marketheat.operators.reports import pearson, with_state
from marketheat.plans import forecasts, incremental, inputs, mining, side_tables
from marketheat.session import materialize, run_folder
from marketheat.sources.sinks import write_table

PROFILE_PEOPLE = ["population", "median_household_income", "median_gross_rent", "rent_burden_pct", "homeownership_rate"]


def market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ZIP known to any source: both heat scores, momentum, prices and demographics."""
    listing = mining.zip_scores_unclustered(spark, data_dir).select("_zip", "zip_name", F.col("heat_score").alias("listing_score"), "median_listing_price")
    change = incremental.zip_momentum(spark, data_dir).select("_zip", F.col("delta").alias("score_change"))
    sales = mining.mine_sales_scores(spark, data_dir).select("_zip", F.col("heat_score").alias("sales_score"), "median_sale_price")
    people = side_tables.load_demographics(spark, data_dir).select("_zip", *PROFILE_PEOPLE)
    every = listing.join(change, "_zip", "left").join(sales, "_zip", "full").join(people, "_zip", "full")
    ratio = safe_ratio(F.col("median_listing_price"), F.col("median_household_income"))
    return every.where(F.col("_zip").isNotNull()).select(
        "_zip", "zip_name", "listing_score", "score_change", "sales_score", "median_listing_price", "median_sale_price", *PROFILE_PEOPLE, ratio.alias("price_to_income")
    )


def state_index_growth(index: DataFrame) -> DataFrame:
    """``state, index_growth``: each state's price index in the latest quarter against four quarters earlier."""
    states = index.where(F.col("level") == "state")
    latest = states.agg(F.max("period")).first()[0]
    now, before = (F.max(F.when(F.col("period") == day, F.col("hpi"))) for day in (F.lit(latest), F.add_months(F.lit(latest), -12)))
    return states.groupBy(F.lower("place").alias("state")).agg(safe_ratio(now - before, before).alias("index_growth"))


def price_signals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly price growth per state by listings, closed sales and the price index, and how far they disagree."""
    growths = ["listing_growth", "sales_growth", "index_growth"]
    markets = with_state(mining.zip_scores_unclustered(spark, data_dir)).where(F.col("state").isNotNull())
    sales = mining.mine_sales_scores(spark, data_dir).select("_zip", F.col("median_sale_price_yoy").alias("sales_growth"))
    pairs = materialize(markets.select("_zip", "state", F.col("median_listing_price_yy").alias("listing_growth")).join(sales, "_zip", "left"))
    medians = exact_quantiles(pairs, growths[:2], [0.5], ["state"]).select("state", *[F.col(g)[0].alias(g) for g in growths[:2]])
    out = pairs.groupBy("state").agg(F.count(F.lit(1)).alias("markets")).join(medians, "state", "left")
    out = out.join(state_index_growth(side_tables.load_price_index(spark, data_dir)), "state", "left")
    known = F.filter(F.array(*growths), lambda g: g.isNotNull())
    spread = F.when(F.size(known) >= 2, F.array_max(known) - F.array_min(known))
    return out.select("state", "markets", *growths, spread.alias("spread"))


def heat_score_backtest(spark: SparkSession, data_dir: str, horizon: int = 12, min_plausible: float = config.MIN_PLAUSIBLE_PRICE) -> DataFrame:
    """Whether the heat score foretells prices: each month's scores against growth over the next ``horizon`` months.

    Every month is scored on the panel as it stood then. Markets count when
    they have a score and plausible prices at both ends. Returns the Pearson
    correlation, and the mean growth of markets at or above the median score
    and of those below it.
    """
    rows = inputs.zip_rows(spark, data_dir)
    scores = backfill_snapshots(rows, months=None).where(F.col("heat_score").isNotNull()).select("_zip", "data_through", "heat_score")
    price = series.monthly_series(rows, "median_listing_price").where(F.col("y") >= min_plausible)
    price = materialize(price)
    now = price.select("_zip", F.col("ds").alias("data_through"), F.col("y").alias("price"))
    later = price.select("_zip", F.add_months("ds", -horizon).alias("data_through"), F.col("y").alias("later_price"))
    at = ["_zip", "data_through"]
    counted = scores.join(now, at).join(later, at)
    counted = materialize(counted.select("data_through", "heat_score", (F.col("later_price") / F.col("price") - 1).alias("growth")))
    middle = exact_quantiles(counted, ["heat_score"], [0.5], ["data_through"]).select("data_through", F.col("heat_score")[0].alias("middle"))
    hot = F.col("heat_score") >= F.col("middle")
    return counted.join(F.broadcast(middle), "data_through").groupBy("data_through").agg(
        F.count(F.lit(1)).alias("markets"),
        pearson("heat_score", "growth").alias("correlation"),
        F.avg(F.when(hot, F.col("growth"))).alias("hot_growth"),
        F.avg(F.when(~hot, F.col("growth"))).alias("cool_growth"),
    )


def learned_forecast_accuracy(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Held-out error of the learned forecaster per market, next to the exact trend and month-effect model.

    Stores every held-out prediction of both models at
    ``out/heldout_predictions`` and markets without one at ``out/skipped_markets``.
    """
    out = out or run_folder(spark, "forecast-accuracy")
    points = materialize(forecasts.price_series(spark, data_dir, top=None))
    run = materialize(learned.backtest_markets(points))
    fitted = learned.results(run).select("_zip", "ds", F.col("yhat").alias("learned_yhat"), F.col("abs_pct_error").alias("learned_error"))
    exact = forecasting.trend_season_backtest(points).select("_zip", "ds", "actual", F.col("yhat").alias("exact_yhat"), F.col("abs_pct_error").alias("exact_error"))
    held_out = write_table(exact.join(fitted, ["_zip", "ds"], "left"), f"{out}/heldout_predictions")
    write_table(learned.skipped(run), f"{out}/skipped_markets")
    errors = held_out.groupBy("_zip").agg(F.count(F.lit(1)).alias("months_tested"), F.avg("exact_error").alias("exact_mape"), F.avg("learned_error").alias("learned_mape"))
    return errors.withColumn("learned_better", F.col("learned_mape") < F.col("exact_mape"))


def market_deep_dive(spark: SparkSession, data_dir: str, markets: list[str] | None = None, metric: str = "median_listing_price", start=None, end=None) -> DataFrame:
    """One metric of chosen markets over a date range: values, change on a year earlier, fit and 12-month forecast.

    Without ``markets`` the hottest one is studied. Only the chosen markets
    are fitted. Series under 12 points have no fit and no forecast.
    """
    rows = inputs.zip_rows(spark, data_dir)
    if markets is None:
        hottest = forecasts.top_keys(mining.zip_scores_unclustered(spark, data_dir), 1).first()
        markets = [hottest[0] if hottest else rows.agg(F.min("_zip")).first()[0]]
    points = series.series_slice(rows.where(F.col("_zip").isin(markets)), metric, start=start, end=end)
    points = materialize(series.monthly_series(points, "value", period="ds"))
    fit = learned.results(materialize(learned.forecast_markets(points)))
    out = series.yoy_change(points).join(fit, ["_zip", "ds"], "full")
    return out.withColumn("is_forecast", F.coalesce("is_forecast", F.lit(False))).select(
        "_zip", "ds", "value", "prev_year", "yoy_delta", "yoy_pct", "yhat", "yhat_lower", "yhat_upper", "is_forecast"
    )
