"""Forecasts of active listings for ZIPs, states and the nation that add up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketheat import config
from marketheat.functions.columns import safe_ratio
from marketheat.operators import learned
from marketheat.operators.reconciling import reconcile
from marketheat.operators.series import monthly_series
from marketheat.plans import inputs
from marketheat.plans.price_moves import market_states
from marketheat.session import materialize, run_folder
from marketheat.sources.sinks import write_table

RECENT = 3  # a market must have a value in this many months up to the latest
LEVELS = ["zip", "state", "nation"]
KEYS = [["state", "_zip"], ["state"], []]


def reconciled_forecasts(spark: SparkSession, data_dir: str, out: str | None = None, metric: str = "active_listing_count", periods: int = config.FORECAST_PERIODS, held_out: int = config.BACKTEST_HORIZON) -> DataFrame:
    """``metric`` of every market, state and the nation for the next months, so that all levels agree.

    Markets need a value in the last three months, 12 values, a state and a
    fit that works; the others are stored with the reason at
    ``out/skipped_markets``. ``out/accuracy`` tells for each level how far the
    last ``held_out`` months were off when forecast from what lay before,
    with and without reconciling. ``base`` is a series' own forecast. The
    result is stored at ``out/forecasts``; it is empty if no market qualifies.
    """
    out = out or run_folder(spark, "reconciled-forecasts")
    rows = inputs.zip_rows(spark, data_dir)
    points = materialize(monthly_series(rows, metric).join(market_states(rows), "_zip", "left"))
    latest = inputs.latest_period(rows) or dt.date(1970, 1, 1)
    forecasts, _, skipped = _forecast(points, latest, periods)
    write_table(skipped, f"{out}/skipped_markets")
    before = inputs.month_start_minus(latest, held_out)
    tested, leaves, _ = _forecast(points.where(F.col("ds") <= F.lit(before)), before, held_out)
    actual = _level_sums(points.join(leaves, "_zip", "left_semi"), latest)
    write_table(_accuracy(tested, actual), f"{out}/accuracy")
    return write_table(forecasts, f"{out}/forecasts")


def _forecast(points: DataFrame, latest: dt.date, periods: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Forecasts of all levels after ``latest``, the markets that take part, and those that don't."""
    recent = inputs.month_start_minus(latest, RECENT - 1)
    markets = points.groupBy("_zip", "state").agg(F.count(F.lit(1)).alias("n"), F.max("ds").alias("last"))
    reason = F.when(F.col("state").isNull(), "no state").when(F.col("n") < config.FORECAST_MIN_HISTORY, "short history").when(F.col("last") < F.lit(recent), "no recent value")
    markets = materialize(markets.select("_zip", "state", reason.alias("reason")))
    fit = points.join(markets.where("reason IS NULL"), "_zip", "left_semi")
    fitted = materialize(learned.forecast_markets(fit, periods + RECENT - 1))
    ahead = F.col("is_forecast") & (F.col("ds") > F.lit(latest)) & (F.col("ds") <= F.add_months(F.lit(latest), periods))
    own = learned.results(fitted).where(ahead).select("_zip", "ds", F.col("yhat").alias("base"))
    leaves = own.select("_zip").distinct()
    sums = _level_sums(points.join(leaves, "_zip", "left_semi"), latest).where("level != 'zip'")
    named = sums.select(F.concat_ws(":", "level", "id").alias("_zip"), "ds", F.col("value").alias("y"))
    above = materialize(learned.results(learned.forecast_markets(named, periods)).where(ahead))
    states = above.where(F.col("_zip").startswith("state:")).select(F.substring("_zip", len("state:") + 1, 2**31 - 1).alias("state"), "ds", F.col("yhat").alias("base"))
    nation = above.where(F.col("_zip") == "nation:all").select("ds", F.col("yhat").alias("base"))
    levels = reconcile([own.join(markets.select("_zip", "state"), "_zip"), states, nation], KEYS)
    ids = [F.col("_zip"), F.col("state"), F.lit("all")]
    parts = [level.select(F.lit(name).alias("level"), i.alias("id"), "ds", "base", "yhat") for level, name, i in zip(levels, LEVELS, ids, strict=True)]
    skipped = markets.where("reason IS NOT NULL").select("_zip", "reason").union(learned.skipped(fitted))
    return materialize(parts[0].union(parts[1]).union(parts[2])), leaves, skipped


def _level_sums(points: DataFrame, latest: dt.date) -> DataFrame:
    """``level, id, ds, value``: each market's values, and their monthly sums per state and nation up to ``latest``.

    In the sums a market's missing month counts with its nearest earlier
    value, else its first. A sum starts in the first month with any value.
    """
    start = points.agg(F.min("ds")).first()[0] or latest
    own = Window.partitionBy("_zip").orderBy("ds")
    until = F.coalesce(F.add_months(F.lead("ds").over(own), -1), F.lit(latest))
    since = F.when(F.lag("ds").over(own).isNull(), F.lit(start)).otherwise(F.col("ds"))
    spans = points.select("state", "ds", "y", since.alias("since"), until.alias("until"))
    filled = spans.select("state", "y", F.col("ds").alias("seen"), F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))).alias("ds"))
    by_state = filled.groupBy("state", "ds").agg(F.sum("y").alias("value"), F.min("seen").alias("seen"))
    begun = F.col("ds") >= F.min("seen").over(Window.partitionBy("state"))
    by_state = materialize(by_state.withColumn("begun", begun))
    nation = by_state.groupBy("ds").agg(F.sum("value").alias("value")).select(F.lit("nation"), F.lit("all"), "ds", "value")
    markets = points.select(F.lit("zip").alias("level"), F.col("_zip").alias("id"), "ds", F.col("y").alias("value"))
    return markets.union(by_state.where("begun").select(F.lit("state"), "state", "ds", "value")).union(nation)


def _accuracy(forecasts: DataFrame, actual: DataFrame) -> DataFrame:
    """Per level, the sum of absolute errors as a share of the sum of actual values."""

    def error(value: str) -> F.Column:
        return safe_ratio(F.sum(F.abs(F.col(value) - F.col("value"))), F.sum("value"))

    pairs = forecasts.join(actual, ["level", "id", "ds"])
    return pairs.groupBy("level").agg(F.count(F.lit(1)).alias("values"), error("base").alias("error_before"), error("yhat").alias("error_after"))
