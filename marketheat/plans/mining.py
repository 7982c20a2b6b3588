"""Mining jobs: score every market of each provider over the latest months.

``mine_zip_scores`` is the flagship: it averages each ZIP's latest three
months, scores the cross-section with the heat score and clusters it.
County and sales scores repeat the scoring on their own sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketheat import config
from marketheat.operators.clustering import cluster_markets
from marketheat.operators.history import SnapshotStore, snapshot_rows
from marketheat.operators.scoring import cross_section, heat_score, score_markets, trailing_months
from marketheat.operators.tracker import latest_publication
from marketheat.plans import inputs
from marketheat.session import materialize, run_folder
from marketheat.sources.sinks import write_table

ZIP_SCORE_COLUMNS = ["_zip", "zip_name"] + config.ZIP_METRICS + ["data_months", "heat_score"]
COUNTY_SCORE_COLUMNS = ["county_fips", "county_name"] + config.COUNTY_METRICS + ["data_months", "heat_score"]
SALES_SCORE_COLUMNS = ["_zip"] + config.SALES_METRICS + ["data_periods", "heat_score"]


def zip_scores(rows: DataFrame, lookback: int = config.LOOKBACK, approx: bool = False) -> DataFrame:
    """Heat-scored ZIP cross-section (no clusters) of keyed panel rows."""
    return score_markets(rows, lookback=lookback, approx=approx).select(*ZIP_SCORE_COLUMNS)


def zip_cross_section(spark: SparkSession, data_dir: str, lookback: int = config.LOOKBACK) -> DataFrame:
    """The ZIP cross-section (means over the trailing window) before scoring.

    The window's cut-off reaches the Parquet scan, so only the latest
    months' row groups are read for the aggregation.
    """
    window = inputs.zip_window(spark, data_dir, lookback)
    return materialize(cross_section(window, "_zip", "zip_name", config.ZIP_METRICS, max(1, lookback - 1)))


def zip_scores_of(spark: SparkSession, data_dir: str, lookback: int = config.LOOKBACK, approx: bool = False) -> DataFrame:
    """Heat-scored ZIP cross-section of a table folder (no clusters)."""
    return heat_score(zip_cross_section(spark, data_dir, lookback), approx=approx).select(*ZIP_SCORE_COLUMNS)


def zip_scores_with_clusters(rows: DataFrame, lookback: int = config.LOOKBACK, starts: int = config.CLUSTER_STARTS) -> DataFrame:
    scores = zip_scores(rows, lookback)
    return cluster_markets(scores, starts=starts).select(*ZIP_SCORE_COLUMNS, "cluster_id", "cluster_label")


def mine_zip_scores(spark: SparkSession, data_dir: str, out: str | None = None, keep: int = config.MAX_SNAPSHOTS) -> DataFrame:
    """The monthly run: score and cluster every ZIP market, and keep the month in the history.

    Replaces ``out/market_scores``, records the latest data month in
    ``out/score_history`` and keeps that to ``keep`` months. Without ``out``
    a new folder in the shared storage is used. Returns the stored scores.
    """
    out = out or run_folder(spark, "zip-scores")
    result = cluster_markets(zip_scores_of(spark, data_dir)).select(*ZIP_SCORE_COLUMNS, "cluster_id", "cluster_label")
    stored = write_table(result, f"{out}/market_scores")
    latest = inputs.latest_period(inputs.zip_rows(spark, data_dir))
    if latest is not None:
        history = SnapshotStore(spark, f"{out}/score_history")
        history.record(snapshot_rows(stored, latest))
        history.retain(keep)
    return stored


def zip_scores_unclustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ZIP cross-section with heat scores, for jobs that need no clusters."""
    return zip_scores_of(spark, data_dir)


def county_scores(rows: DataFrame, lookback: int = config.LOOKBACK) -> DataFrame:
    scored = score_markets(rows, key="county_fips", name="county_name", metrics=config.COUNTY_METRICS, lookback=lookback)
    return scored.select(*COUNTY_SCORE_COLUMNS)


def mine_county_scores(spark: SparkSession, data_dir: str, out: str | None = None):
    """Score every county with the listing weights; None when the source is absent."""
    window = inputs.county_window(spark, data_dir, config.LOOKBACK)
    if window is None:
        return None
    xs = cross_section(window, "county_fips", "county_name", config.COUNTY_METRICS, max(1, config.LOOKBACK - 1))
    result = heat_score(materialize(xs)).select(*COUNTY_SCORE_COLUMNS)
    return write_table(result, out or run_folder(spark, "county-scores"))


def sales_scores(panel: DataFrame, lookback: int = config.LOOKBACK) -> DataFrame:
    """Sales-tracker scores: latest publication per grain, no coverage filter."""
    current = latest_publication(panel)
    window = trailing_months(current, lookback)
    xs = cross_section(window, "_zip", None, config.SALES_METRICS, 1, count_name="data_periods")
    return heat_score(materialize(xs), config.SALES_WEIGHTS).select(*SALES_SCORE_COLUMNS)


def mine_sales_scores(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Sales-tracker scores of a table folder; only the trailing months are shuffled."""
    current = latest_publication(inputs.sales_window(spark, data_dir, config.LOOKBACK))
    xs = cross_section(current, "_zip", None, config.SALES_METRICS, 1, count_name="data_periods")
    result = heat_score(materialize(xs), config.SALES_WEIGHTS).select(*SALES_SCORE_COLUMNS)
    return write_table(result, out or run_folder(spark, "sales-scores"))
