"""The regular market report, built from stored result tables.

Each group of results is rebuilt only when the files of its source changed
since the last run into the same folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.operators import history, indicators, reports
from marketheat.plans import forecasts, incremental, mining, side_tables
from marketheat.plans.reports import cluster_distribution, cluster_summary
from marketheat.session import run_folder
from marketheat.sources.files import table_path
from marketheat.sources.sinks import read_table, write_table

# Macro series on the report's front page, in order.
HEADLINE = ["MORT30FX", "TSY10Y", "POLICYAVG", "JOBLESS", "STARTS", "HPIX20"]
STATE_SCHEMA = "files bigint, digest decimal(38,0)"


def source_state(spark: SparkSession, data_dir: str, sources: list[str]) -> DataFrame:
    """The number of files of the sources and a digest of their paths, sizes and times; no content is read."""
    found = spark.createDataFrame([], "path string, modificationTime timestamp, length bigint")
    for source in sources:
        try:
            files = spark.read.format("binaryFile").load(table_path(data_dir, source))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            continue
        found = found.union(files.select("path", "modificationTime", "length"))
    digest = F.coalesce(F.sum(F.xxhash64(*found.columns).cast("decimal(38,0)")), F.lit(0))
    return found.agg(F.count(F.lit(1)).alias("files"), digest.cast("decimal(38,0)").alias("digest"))


def rebuild_if_changed(spark: SparkSession, data_dir: str, out: str, sources: list[str], build: Callable[[], object]) -> None:
    """Run ``build`` unless it already ran for just these files; their state is stored once it succeeded."""
    mark = f"{out}/source_state/{'-'.join(sources)}"
    now = source_state(spark, data_dir, sources).first()
    if read_table(spark, mark, STATE_SCHEMA).first() != now:
        build()
        write_table(spark.createDataFrame([now], STATE_SCHEMA), mark)


def build_market_tables(spark: SparkSession, data_dir: str, out: str) -> None:
    """Scores, momentum, clusters, forecasts and backtests of the ZIP panel."""
    scores = mining.mine_zip_scores(spark, data_dir, out)
    snapshots = incremental.backfill_score_history(spark, data_dir, months=2, store=f"{out}/score_history")
    write_table(history.momentum(snapshots), f"{out}/momentum")
    write_table(cluster_summary(spark, data_dir, scores=scores), f"{out}/cluster_summary")
    write_table(cluster_distribution(spark, data_dir, scores=scores), f"{out}/cluster_distribution")
    forecasts.forecast_top_markets(spark, data_dir, f"{out}/forecast_section", scores)
    forecasts.backtest_top_markets(spark, data_dir, f"{out}/backtest_section", scores)


def build_macro_table(spark: SparkSession, data_dir: str, out: str) -> None:
    """Latest macro values; an empty table if no series has any observation."""
    try:
        series = side_tables.load_macro_series(spark, data_dir, f"{out}/macro_series")
    except side_tables.NoSeriesError:
        series = spark.createDataFrame([], "series_id string, label string, freq string, units string, date date, value double")
    write_table(indicators.latest_values(series), f"{out}/macro_values")


def build_county_table(spark: SparkSession, data_dir: str, out: str) -> None:
    """County scores; an empty table if the optional source is absent."""
    if mining.mine_county_scores(spark, data_dir, f"{out}/county_scores") is None:
        write_table(spark.createDataFrame([], "county_fips string, county_name string, heat_score double"), f"{out}/county_scores")


def section(name: str, rows: DataFrame, position: str, key: str, label: str, value: str, change: str | None = None) -> DataFrame:
    """Lines of one report section."""
    moved = F.col(change) if change else F.lit(None)
    return rows.select(
        F.lit(name).alias("section"),
        F.col(position).cast("int").alias("position"),
        F.col(key).cast("string").alias("id"),
        F.col(label).alias("label"),
        F.col(value).cast("double").alias("value"),
        moved.cast("double").alias("change"),
    )


def headline_rows(values: DataFrame, headline: list[str]) -> DataFrame:
    """The chosen macro series that have a value, numbered in the order of ``headline``."""
    chosen = values.where(F.col("series_id").isin(headline) & F.col("value").isNotNull())
    return reports.ranked(chosen, [F.array_position(F.array(*map(F.lit, headline)), F.col("series_id"))], len(headline))


def market_report(spark: SparkSession, data_dir: str, out: str | None = None, headline: list[str] = HEADLINE) -> DataFrame:
    """Hottest markets and counties, movers, metros and headline macro series, one row per report line.

    Result tables are stored under ``out`` (a new folder by default), among
    them those of the cluster, forecast and backtest sections. A later run
    reuses what its sources didn't change. Replaces ``out/market_report``.
    """
    out = out or run_folder(spark, "market-report")
    rebuild_if_changed(spark, data_dir, out, ["zip_history"], lambda: build_market_tables(spark, data_dir, out))
    rebuild_if_changed(spark, data_dir, out, ["county_history"], lambda: build_county_table(spark, data_dir, out))
    rebuild_if_changed(spark, data_dir, out, ["macro_files", "macro_catalog"], lambda: build_macro_table(spark, data_dir, out))
    rebuild_if_changed(spark, data_dir, out, ["hpi_state", "hpi_metro"], lambda: side_tables.load_price_index(spark, data_dir, f"{out}/price_index"))

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(f"{out}/{name}")

    movers = history.top_movers(stored("momentum"), 15)
    lines = [
        section("markets", reports.top_markets(stored("market_scores"), 25), "rank", "_zip", "label", "heat_score"),
        section("counties", reports.top_counties(stored("county_scores"), 15), "rank", "county_fips", "label", "heat_score"),
        section("movers", reports.ranked(movers, [F.desc("delta"), F.asc("_zip")], 30), "rank", "_zip", "zip_name", "heat_score_latest", "delta"),
        section("metros", indicators.metro_movers(stored("price_index"), 15), "rank", "place_id", "place", "hpi", "yoy_pct"),
        section("macro", headline_rows(stored("macro_values"), headline), "rank", "series_id", "label", "value", "change_1y"),
    ]
    report = lines[0]
    for more in lines[1:]:
        report = report.unionByName(more)
    return write_table(report, f"{out}/market_report")
