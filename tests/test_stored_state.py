"""Jobs leave their stored tables behind, and runs build on what the last one left."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from marketheat.plans import forecasts, incremental, ingest, mining, refresh, side_tables
from marketheat.sources import demographics
from marketheat.sources.files import open_source
from tests.conftest import table_dir
from tests.test_ingest_checks import REFRESHED, SOURCES, copy_tables


@pytest.mark.parametrize(
    "job, table",
    [
        (ingest.read_zip_panel, ""),
        (ingest.read_sales_panel, ""),
        (mining.mine_zip_scores, "market_scores"),
        (mining.mine_county_scores, ""),
        (mining.mine_sales_scores, ""),
        (side_tables.load_macro_series, ""),
        (side_tables.load_price_index, ""),
        (side_tables.load_demographics, ""),
        (incremental.quarantine_panel_rows, "quarantine"),
        (incremental.upsert_sales_tracker, ""),
        (forecasts.forecast_top_markets, "forecasts"),
        (forecasts.backtest_top_markets, "backtest"),
    ],
)
def test_results_are_stored_and_replaced(spark, scratch, job, table):
    path = os.path.join(scratch, "out")
    first = job(spark, table_dir("sf0.001"), path).count()
    assert job(spark, table_dir("sf0.001"), path).count() == first
    assert spark.read.parquet(os.path.join(path, table)).count() == first


def test_more_markets_than_a_page_shows(spark):
    assert forecasts.history_of_top(spark, table_dir("sf0.001"), 501).count() > 0


def test_second_refresh_finds_nothing_new(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    copy_tables(spark, landing, names=SOURCES + REFRESHED)
    first = refresh.refresh_all(spark, landing, out, dt.datetime(2026, 11, 1))
    loaded = first.where("fetched_at = '2026-11-01'").count()
    assert loaded > 0
    # Only objects without any validator to compare are loaded again.
    assert incremental.detect_source_changes(spark, landing, when_unverifiable=False, manifest=first).where("changed").isEmpty()
    again = refresh.refresh_all(spark, landing, out, dt.datetime(2026, 11, 2))
    assert again.where("fetched_at = '2026-11-02'").count() < loaded


def test_numbered_export_files_are_text(spark, scratch):
    with gzip.open(os.path.join(scratch, "export.tsv000.gz"), "wt") as f:
        f.write("A\tB\n1\tx, y\n")
    assert [tuple(r) for r in open_source(spark, os.path.join(scratch, "export.tsv000.gz")).collect()] == [("1", "x, y")]


def test_newest_response_file_wins(spark, scratch):
    header = '["NAME","B01003_001E","B19013_001E","B25064_001E","B25071_001E","B25003_001E","B25003_002E","zip code tabulation area"]'
    for i, name in enumerate(["z.json", "m.json", "a.json", "k.json"]):
        path = os.path.join(scratch, name)
        with open(path, "w") as f:
            f.write(f'[{header},["x","{i}","1","1","1","2","1","00501"]]')
        os.utime(path, (1_700_000_000 + 60 * i,) * 2)
    loaded = demographics.load_demographics(demographics.responses_from_files(spark, scratch))
    assert [r["population"] for r in loaded.collect()] == [3]
