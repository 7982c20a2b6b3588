"""Jobs that study how markets move: against each other, over time and after macro series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat import config
from marketheat.functions.columns import state_of
from marketheat.operators import leading, regimes, skyline, twins, unusual
from marketheat.operators.matched_index import matched_index
from marketheat.operators.series import monthly_series
from marketheat.plans import inputs, mining, side_tables
from marketheat.session import materialize, run_folder
from marketheat.sources.sinks import write_table


def listing_prices(rows: DataFrame, min_plausible: float = config.MIN_PLAUSIBLE_PRICE) -> DataFrame:
    """``_zip, ds, y``: each market's mean listing price per month, placeholder prices left out."""
    return monthly_series(rows, "median_listing_price").where(F.col("y") >= min_plausible)


def market_states(rows: DataFrame) -> DataFrame:
    """``_zip, state``: the state in the newest name of each market; markets without one are left out."""
    named = rows.where(F.col("zip_name").isNotNull()).groupBy("_zip").agg(F.max(F.struct("_period", "zip_name")).alias("last"))
    return named.select("_zip", state_of(F.col("last.zip_name")).alias("state")).where(F.col("state").isNotNull())


def matched_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing prices per state and month as an index that markets can enter and leave without moving it.

    Every market is only compared with itself in other months. The earliest
    month linked to a month by common markets is its ``base_ds``, where the
    index is 100.
    """
    rows = inputs.zip_rows(spark, data_dir)
    return matched_index(listing_prices(rows).join(market_states(rows), "_zip"), "state", "_zip")


def market_twins(spark: SparkSession, data_dir: str, n: int = 10, min_months: int = 24, min_overlap: float = 0.8, out: str | None = None) -> DataFrame:
    """The ``n`` markets whose listing prices moved most like each market's own, at whatever level.

    Stored at ``out/twins``; ``out/comparisons`` tells how many pairs of
    markets had to be compared.
    """
    out = out or run_folder(spark, "market-twins")
    prices = materialize(listing_prices(inputs.zip_rows(spark, data_dir)))
    found, compared = twins.market_twins(prices, n, min_months, min_overlap)
    write_table(compared, f"{out}/comparisons")
    return write_table(found, f"{out}/twins")


def market_regimes(spark: SparkSession, data_dir: str, min_points: int = 6, penalty: float = 0.02) -> DataFrame:
    """When each market's price trend changed, and how fast prices grew a month in each phase."""
    return regimes.growth_phases(listing_prices(inputs.zip_rows(spark, data_dir)), min_points, penalty)


def unusual_months(spark: SparkSession, data_dir: str, metric: str = "median_listing_price") -> DataFrame:
    """Every month of every market, with what its trend and season give for it, and whether it fits neither."""
    return unusual.unusual_months(monthly_series(inputs.zip_rows(spark, data_dir), metric))


def undominated_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored markets that no other market beats on all heat-score features, whatever the size of the weights."""
    scored = mining.zip_scores_unclustered(spark, data_dir).where(F.col("heat_score").isNotNull())
    features = config.LISTING_WEIGHTS
    return skyline.undominated(materialize(scored.select("_zip", "zip_name", *features, "heat_score")), features)


def leading_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro series whose quarterly changes come one to eight quarters before a state's price growth.

    Copies of an index row count once. ``leads`` bounds the share of false findings over all tests.
    """
    quarter = F.col("year") * 4 + F.col("quarter")
    index = inputs.raw(spark, data_dir, "hpi_state").where(F.col("hpi") > 0).groupBy(F.col("place").alias("state"), quarter.cast("int").alias("quarter"))
    growth = leading.quarter_changes(index.agg(F.max("hpi").alias("value")), "state", lambda a, b: F.ln(b / a))
    observed = side_tables.load_macro_series(spark, data_dir).where(F.col("value").isNotNull())
    means = observed.groupBy("series_id", (F.year("date") * 4 + F.quarter("date")).alias("quarter")).agg(F.avg("value").alias("value"))
    changes = leading.quarter_changes(means, "series_id", lambda a, b: b - a)
    tests = leading.lagged_correlations(growth, changes)
    return leading.with_discoveries(tests).select("state", "series_id", "lag", "pairs", "correlation", "leads")
