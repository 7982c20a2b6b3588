"""Every job with an exact definition matches its reference SQL.

Runs on the 0.01 scale tables and on the small tables with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from marketheat.plans import forecasts, incremental, ingest, mining, oracles, reports, series, side_tables, signals, vintages
from tests.conftest import duck, duck_rows, same_rows, spark_rows, table_dir


JOBS = {
    "read_zip_panel": ingest.read_zip_panel,
    "read_county_panel": ingest.read_county_panel,
    "read_sales_panel": ingest.read_sales_panel,
    "mine_county_scores": mining.mine_county_scores,
    "mine_sales_scores": mining.mine_sales_scores,
    "top_markets": reports.top_markets,
    "top_counties": reports.top_counties,
    "state_heat": reports.state_heat,
    "filter_by_state": reports.filter_by_state,
    "search_markets": reports.search_markets,
    "top_markets_by_state": reports.top_markets_by_state,
    "compare_providers": reports.compare_providers,
    "provider_agreement": reports.provider_agreement,
    "provider_disagreements": reports.provider_disagreements,
    "panel_profile": reports.panel_profile,
    "zip_directory": reports.zip_directory,
    "state_directory": reports.state_directory,
    "county_directory": reports.county_directory,
    "market_series_slice": series.market_series_slice,
    "county_trend": series.county_trend,
    "seasonal_profile": series.seasonal_profile,
    "yoy_change": series.yoy_change,
    "holdout_split": forecasts.holdout_split,
    "history_of_top": forecasts.history_of_top,
    "trend_season_forecast": forecasts.trend_season_forecast,
    "trend_season_backtest": forecasts.trend_season_backtest,
    "skipped_markets": forecasts.skipped_markets,
    "mape_summary": forecasts.mape_summary,
    "backtest_overview": forecasts.backtest_overview,
    "projected_change": forecasts.projected_change,
    "label_forecasts": forecasts.label_forecasts,
    "hot_markets_outlook": forecasts.hot_markets_outlook,
    "market_overview": reports.market_overview,
    "load_price_index": side_tables.load_price_index,
    "metro_movers": side_tables.metro_movers,
    "latest_macro_values": side_tables.latest_macro_values,
    "series_coverage": side_tables.series_coverage,
    "load_demographics": side_tables.load_demographics,
    "detect_source_changes": incremental.detect_source_changes,
    "quarantine_panel_rows": incremental.quarantine_panel_rows,
    "county_momentum": incremental.county_momentum,
    "heat_score_backtest": signals.heat_score_backtest,
    "market_profile": signals.market_profile,
    "price_signals_by_state": signals.price_signals_by_state,
    "sales_score_vintages": vintages.sales_score_vintages,
    "update_fetch_manifest_run": incremental.record_landed_files,
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    path = table_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = JOBS[name](spark, path)
    want = duck_rows(duck(path), oracles.ORACLES[name])
    same_rows(spark_rows(got), want)


def test_zip_scores_match_reference_sql(spark):
    """The ZIP cross-section and heat score (clusters are learned, so checked elsewhere)."""
    path = table_dir("sf0.01")
    got = mining.mine_zip_scores(spark, path).drop("cluster_id", "cluster_label")
    same_rows(spark_rows(got), duck_rows(duck(path), oracles.ZIP_HEAT_SCORES))


def test_source_freshness_matches_reference_sql(spark):
    from datetime import datetime, timezone

    path = table_dir("sf0.01")
    got = incremental.source_freshness(spark, path, datetime(2026, 11, 1, tzinfo=timezone.utc))
    same_rows(spark_rows(got), duck_rows(duck(path), oracles.LOAD_AGE))


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfilled_history_matches_reference_sql(spark, folder):
    path = table_dir(folder)
    got = incremental.backfill_score_history(spark, path).drop("snapshot_at")
    same_rows(spark_rows(got), duck_rows(duck(path), oracles.BACKFILLED_SNAPSHOTS))
