"""Report jobs built on the scored cross-sections.

Each job opens its sources from ``data_dir``, derives the scores it needs
and returns a DataFrame; nothing is collected except the small fitted
statistics inside scoring and clustering. Jobs over ZIP scores also take a
stored ``scores`` table, and then read nothing else.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat import config
from marketheat.operators import reports
from marketheat.plans import inputs, mining


def top_markets(spark: SparkSession, data_dir: str, n: int = 25, scores: DataFrame | None = None) -> DataFrame:
    """The hottest ZIP markets, ranked and labelled."""
    return reports.top_markets(scores or mining.zip_scores_unclustered(spark, data_dir), n)


def top_counties(spark: SparkSession, data_dir: str, n: int = 15):
    scores = mining.mine_county_scores(spark, data_dir)
    return None if scores is None else reports.top_counties(scores, n)


def state_heat(spark: SparkSession, data_dir: str, scores: DataFrame | None = None) -> DataFrame:
    return reports.state_heat(scores or mining.zip_scores_unclustered(spark, data_dir))


def filter_by_state(spark: SparkSession, data_dir: str, states: list[str] | None = ("ca", "tx"), scores: DataFrame | None = None) -> DataFrame:
    return reports.filter_by_state(scores or mining.zip_scores_unclustered(spark, data_dir), list(states or []))


def top_markets_by_state(spark: SparkSession, data_dir: str, n: int = 10, scores: DataFrame | None = None) -> DataFrame:
    return reports.top_markets_by_state(scores or mining.zip_scores_unclustered(spark, data_dir), n)


def search_markets(spark: SparkSession, data_dir: str, text: str = "ridge", scores: DataFrame | None = None) -> DataFrame:
    return reports.search_markets(scores or mining.zip_scores_unclustered(spark, data_dir), text)


def sample_markets(spark: SparkSession, data_dir: str, n: int = 2000, seed: int = 42, scores: DataFrame | None = None) -> DataFrame:
    return reports.sample_markets(scores or mining.zip_scores_unclustered(spark, data_dir), n, seed)


def cluster_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster membership of every ZIP market of the cross-section."""
    return mining.mine_zip_scores(spark, data_dir).select("_zip", "cluster_id", "cluster_label")


def cluster_summary(spark: SparkSession, data_dir: str, scored_only: bool = True, scores: DataFrame | None = None) -> DataFrame:
    return reports.cluster_summary(scores or mining.mine_zip_scores(spark, data_dir), scored_only)


def cluster_distribution(spark: SparkSession, data_dir: str, scores: DataFrame | None = None) -> DataFrame:
    return reports.cluster_distribution(scores or mining.mine_zip_scores(spark, data_dir))


def compare_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing and sales scores of the same ZIPs side by side.

    The two providers' scores are independent, so their fitting jobs are
    submitted from two threads and the scheduler runs them concurrently.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        listing = pool.submit(mining.zip_scores_unclustered, spark, data_dir)
        sales = pool.submit(mining.mine_sales_scores, spark, data_dir)
        return reports.compare_providers(listing.result(), sales.result())


def provider_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.provider_agreement(compare_providers(spark, data_dir))


def provider_disagreements(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    return reports.provider_disagreements(compare_providers(spark, data_dir), n)


def zip_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_directory(inputs.zip_rows(spark, data_dir), ["_zip"])


def state_directory(spark: SparkSession, data_dir: str, scores: DataFrame | None = None) -> DataFrame:
    return reports.state_directory(scores or mining.zip_scores_unclustered(spark, data_dir))


def county_directory(spark: SparkSession, data_dir: str):
    scores = mining.mine_county_scores(spark, data_dir)
    if scores is None:
        return None
    return reports.market_directory(scores, ["county_fips", "county_name"], ["county_name", "county_fips"])


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.panel_profile(inputs.zip_rows(spark, data_dir), config.ZIP_METRICS)


def approx_panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_panel_profile(inputs.zip_rows(spark, data_dir))


def approx_feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched 1st/99th percentile clip bounds of the five score features."""
    from marketheat.operators.scoring import feature_bounds

    xs = mining.zip_cross_section(spark, data_dir)
    return feature_bounds(xs, list(config.LISTING_WEIGHTS), approx=True)


def approx_heat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat scores with sketched clip bounds, for very large populations."""
    return mining.zip_scores_of(spark, data_dir, approx=True)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: scored markets, mean score, hottest state, forecasts."""
    from marketheat.plans import forecasts

    scores = mining.zip_scores_unclustered(spark, data_dir)
    fc = forecasts.trend_season_forecast(spark, data_dir, scores=scores)
    return overview_of(scores, fc)


def overview_of(scores: DataFrame, forecast: DataFrame) -> DataFrame:
    scored = scores.where(F.col("heat_score").isNotNull())
    head = scored.agg(F.count(F.lit(1)).alias("scored_markets"), F.avg("heat_score").alias("mean_heat_score"))
    hottest = reports.state_heat(scores).limit(1).select(F.col("state").alias("hottest_state"))
    fc = forecast.agg(
        F.count_distinct("_zip").alias("markets_forecast"),
        F.max(F.when(~F.col("is_forecast"), F.col("ds"))).alias("last_fitted_month"),
    )
    return reports.one_row(head, hottest, fc).select(
        "scored_markets", "mean_heat_score", "hottest_state", "markets_forecast", "last_fitted_month"
    )
