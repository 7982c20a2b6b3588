"""Ingest guards: required columns, the optional county source, empty macro loads."""

from __future__ import annotations

import os

import pytest

from marketheat import config
from marketheat.plans import incremental, inputs, side_tables
from marketheat.sources.files import SchemaError
from tests.conftest import table_dir

REFRESHED = ["hpi_state", "hpi_metro", "acs_responses", "fetch_manifest", "source_probes"]
SOURCES = ["zip_history", "zip_current", "county_history", "sales_tracker", "macro_files", "macro_catalog"]


def copy_tables(spark, dst, drop=None, names=SOURCES):
    """Copies the small tables, optionally dropping one column of one table."""
    for name in names:
        df = spark.read.parquet(os.path.join(table_dir("sf0.001"), f"{name}.parquet"))
        if drop and drop[0] == name:
            df = df.drop(drop[1])
        df.write.parquet(os.path.join(dst, f"{name}.parquet"))


def test_every_source_passes_on_complete_tables(spark):
    rows = {r["source"]: (r["missing"], r["ok"]) for r in incremental.validate_source_columns(spark, table_dir("sf0.01")).collect()}
    assert rows == {s: ([], True) for s in ["zip_history", "zip_current", "county_history", "sales_tracker"]}


def test_missing_column_is_reported_and_fails(spark, scratch):
    copy_tables(spark, scratch, drop=("sales_tracker", "MEDIAN_DOM"))
    rows = {r["source"]: (r["missing"], r["ok"]) for r in incremental.validate_source_columns(spark, scratch, fail=False).collect()}
    assert rows["sales_tracker"] == (["MEDIAN_DOM"], False)
    with pytest.raises(SchemaError) as err:
        incremental.validate_source_columns(spark, scratch)
    assert err.value.missing == ["sales_tracker.MEDIAN_DOM"]
    with pytest.raises(SchemaError):
        inputs.sales_panel(spark, scratch)


def test_absent_county_source_skips_county_jobs(spark, scratch):
    copy_tables(spark, scratch, names=["zip_history"])
    assert inputs.county_panel(spark, scratch) is None
    from marketheat.plans import mining, reports

    assert mining.mine_county_scores(spark, scratch) is None
    assert reports.top_counties(spark, scratch) is None


def test_macro_load_fails_when_no_series_remains(spark, scratch):
    lines = spark.createDataFrame([("A.csv", 0, "DATE,A"), ("A.csv", 1, "")], "file_name string, line_no bigint, line string")
    catalog = spark.createDataFrame([("A", None, "daily", None)], "series_id string, label string, freq string, units string")
    lines.write.parquet(os.path.join(scratch, "macro_files.parquet"))
    catalog.write.parquet(os.path.join(scratch, "macro_catalog.parquet"))
    with pytest.raises(side_tables.NoSeriesError):
        side_tables.load_macro_series(spark, scratch)


def test_required_lists_are_exact():
    assert config.ZIP_CURRENT_REQUIRED == ["postal_code", "zip_name", "median_listing_price"]
    assert len(config.SALES_REQUIRED) == 13


def test_refresh_leaves_failed_source_state_untouched(spark, scratch):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    from marketheat.plans.refresh import refresh_all, source_of

    data = os.path.join(scratch, "landed")
    names = SOURCES + REFRESHED
    copy_tables(spark, data, drop=("sales_tracker", "MEDIAN_DOM"), names=names)
    t = datetime(2026, 11, 1, tzinfo=timezone.utc)
    with pytest.raises(SchemaError, match="MEDIAN_DOM"):
        refresh_all(spark, data, os.path.join(scratch, "out"), t, force=True)
    manifest = spark.read.parquet(os.path.join(scratch, "out", "manifest"))
    old = spark.read.parquet(os.path.join(data, "fetch_manifest.parquet"))
    tracker_now = manifest.where(source_of(F.col("name")) == "sales_tracker")
    tracker_before = old.where(source_of(F.col("name")) == "sales_tracker")
    assert sorted(map(tuple, tracker_now.collect())) == sorted(map(tuple, tracker_before.collect()))
    assert os.path.isdir(os.path.join(scratch, "out", "market_scores"))
    assert not os.path.exists(os.path.join(scratch, "out", "sales_scores"))
    assert manifest.where(F.col("fetched_at") == F.lit(t)).count() > 0


def test_refresh_rebuilds_only_changed_sources(spark, scratch):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    from marketheat.plans.refresh import refresh_all, source_of

    data = os.path.join(scratch, "landed")
    names = SOURCES + REFRESHED
    copy_tables(spark, data, names=names)
    changed = {
        r[0]
        for r in incremental.detect_source_changes(spark, data)
        .where(F.col("changed"))
        .select(source_of(F.col("name")))
        .distinct()
        .collect()
    }
    out = os.path.join(scratch, "out")
    refresh_all(spark, data, out, datetime(2026, 11, 1, tzinfo=timezone.utc))
    built = {"zip_history": "market_scores", "county_history": "county_scores", "sales_tracker": "sales_scores", "macro": "macro_series"}
    for source, table in built.items():
        assert os.path.isdir(os.path.join(out, table)) == (source in changed), source
