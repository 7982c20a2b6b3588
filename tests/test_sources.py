"""Readers and cleaners of the landed sources, on small built inputs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from marketheat import config
from marketheat.functions.columns import normalize_zip, parse_paren_pct, parse_period, state_of
from marketheat.operators import changes, indicators
from marketheat.sources import demographics, macro, price_index
from marketheat.sources.files import SchemaError, require_columns
from marketheat.sources.panels import clean_zip_panel, read_zip_panel


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_zip_keys(spark):
    got = one_col(spark, ["731", " 02134 ", "123456", None, "Note: text", "7"], normalize_zip)
    assert got == ["00731", "02134", "123456", None, "Note: text", "00007"]


def test_periods(spark):
    got = one_col(spark, ["202609", "202609.0", "202613", "", "n/a", None, "2026090"], parse_period)
    assert got == [dt.date(2026, 9, 1), dt.date(2026, 9, 1), None, None, None, None, None]


def test_parenthesised_change(spark):
    got = one_col(spark, ["( 6.05)", "(-6.05)", "-", "( 0.00)", " ( 1.5) ", ""], parse_paren_pct)
    assert got == [6.05, -6.05, None, 0.0, 1.5, None]


def test_state_of_name(spark):
    got = one_col(spark, ["austin, TX ", "no comma", None, "a, b, Ca"], state_of)
    assert got == ["tx", None, None, "ca"]


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([("1",)], "postal_code string")
    with pytest.raises(SchemaError) as err:
        require_columns(df, config.ZIP_REQUIRED, "zip_history")
    assert err.value.missing == config.ZIP_REQUIRED[1:]


def test_csv_source_is_read_as_text_then_typed(spark, scratch):
    path = os.path.join(scratch, "zips.csv")
    header = ",".join(config.ZIP_REQUIRED)
    with open(path, "w") as f:
        f.write(header + "\n")
        f.write("731,\"wilwood, al\",202609.0," + ",".join(["1.5"] * 8) + ",NaN\n")
        f.write("footer note,,,,,,,,,,,\n")
    rows = read_zip_panel(spark, path).collect()
    assert rows[0]["_zip"] == "00731" and rows[0]["_period"] == dt.date(2026, 9, 1)
    assert rows[0]["price_increased_share"] is None and rows[0]["pending_ratio"] == 1.5
    assert rows[1]["_period"] is None


def test_macro_missing_marker_headers_and_notes(spark):
    # File lines made up for the test, including a blank line and a trailing note.
    lines = [
        ("A.csv", 0, "observation_date,A"), ("A.csv", 1, "2026-01-01,1.5"), ("A.csv", 2, "2026-01-02,."),
        ("A.csv", 3, "2026-01-03,2.5"), ("A.csv", 4, ""), ("A.csv", 5, "a trailing note"),
        ("B.csv", 0, "DATE,mid,B"), ("B.csv", 1, "2026-02-01,x,7"), ("C.csv", 0, "DATE,C"),
    ]
    ldf = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    cat = spark.createDataFrame([("A", None, "daily", None), ("B", "Bee", "monthly", "u"), ("C", "Cee", "monthly", "u")], "series_id string, label string, freq string, units string")
    out = macro.load_macro_series(ldf, cat)
    rows = sorted((r["series_id"], r["date"], r["value"], r["label"], r["units"]) for r in out.collect())
    assert rows == [
        ("A", dt.date(2026, 1, 1), 1.5, "A", ""), ("A", dt.date(2026, 1, 2), None, "A", ""),
        ("A", dt.date(2026, 1, 3), 2.5, "A", ""), ("B", dt.date(2026, 2, 1), 7.0, "Bee", "u"),
    ]
    assert [r[0] for r in macro.skipped_series(ldf, cat, out).collect()] == ["C"]


def test_latest_values_worked_by_hand(spark):
    # Invented quarterly series. A null ends Q, so its latest value is from April; a year before that is
    # exactly in April. W has nothing a year before its only value.
    quarters = [("Q", dt.date(2024, 4, 1), 3.5), ("Q", dt.date(2024, 7, 1), 9.0), ("Q", dt.date(2025, 1, 1), 4.0), ("Q", dt.date(2025, 4, 1), 2.5), ("Q", dt.date(2025, 7, 1), None)]
    df = spark.createDataFrame([*quarters, ("W", dt.date(2025, 5, 5), 1.0)], "series_id string, date date, value double").select(
        "*", F.lit("a name").alias("label"), F.lit("quarterly").alias("freq"), F.lit("").alias("units")
    )
    got = {r["series_id"]: (r["value"], r["change"], r["change_1y"]) for r in indicators.latest_values(df).collect()}
    assert got == {"Q": (2.5, -1.5, -1.0), "W": (1.0, None, None)}


def test_leap_day_anniversary(spark):
    obs = [("S", dt.date(2023, 2, 28), 1.0), ("S", dt.date(2023, 3, 1), 2.0), ("S", dt.date(2024, 2, 29), 5.0)]
    df = spark.createDataFrame(obs, "series_id string, date date, value double").select(
        "*", F.lit("S").alias("label"), F.lit("daily").alias("freq"), F.lit("").alias("units")
    )
    assert indicators.latest_values(df).first()["change_1y"] == 4.0


def test_price_index_layouts_stack(spark):
    s = spark.createDataFrame([("CA", 2026, 1, 300.0)], price_index.STATE_SCHEMA)
    m = spark.createDataFrame([("Town, ST", 10000, 2026, 1, 200.0, "( 6.05)")], price_index.METRO_SCHEMA)
    rows = {r["level"]: r for r in price_index.combine_hpi(s, m).collect()}
    assert rows["state"]["place_id"] == "CA" and rows["state"]["yoy_pct"] is None
    assert rows["metro"]["place_id"] == "10000" and rows["metro"]["yoy_pct"] == 6.05
    assert rows["metro"]["period"] == dt.date(2026, 1, 1)


def test_demographics_sentinels_and_rate(spark):
    # Responses made up for the test, in the layout the demographics API returns.
    header = ["NAME", "B25003_002E", "B19013_001E", "B25003_001E", "B01003_001E", "B25064_001E", "B25071_001E", "zip code tabulation area"]
    resp1 = json.dumps([header, ["ZCTA5 00001", "150", "-666666666", "200", "1000", "900", "30.1", "00001"], ["ZCTA5 00002", "0", "5", "0", None, "x", "1", "00002"]])
    resp2 = json.dumps([header, ["ZCTA5 00002", "1", "5", "4", "10", "1", "1", "00002"]])
    df = spark.createDataFrame([(1, resp1), (2, resp2)], "batch_id bigint, response string")
    got = {r["_zip"]: r for r in demographics.load_demographics(df).collect()}
    assert got["00001"]["median_household_income"] is None and got["00001"]["homeownership_rate"] == 0.75
    assert got["00002"]["population"] == 10.0 and got["00002"]["homeownership_rate"] == 0.25


def probes_and_manifest(spark):
    # Object names and validators made up for the test.
    probes = spark.createDataFrame(
        [
            ("a", True, False, '"1"', None, None), ("b", True, True, '"1"', None, None), ("c", True, True, '"1"', None, None),
            ("d", True, True, '"2"', None, None), ("e", True, True, None, "Tue", None), ("f", True, True, None, None, "9"),
            ("g", False, True, None, None, None), ("h", False, False, None, None, None),
        ],
        "name string, probe_ok boolean, has_local_copy boolean, etag string, last_modified string, content_length string",
    )
    manifest = spark.createDataFrame(
        [("c", '"1"', "Mon", "5", None), ("d", '"1"', "Mon", "5", None), ("e", None, "Mon", None, None), ("f", '"1"', None, None, None)],
        "name string, etag string, last_modified string, content_length string, fetched_at timestamp",
    )
    return probes, manifest


def test_change_detection_rules(spark):
    probes, manifest = probes_and_manifest(spark)
    got = {r["name"]: (r["changed"], r["reason"]) for r in changes.detect_changes(probes, manifest).collect()}
    assert got == {
        "a": (True, "no local copy"),
        "b": (True, "no recorded state"),
        "c": (False, "etag unchanged"),
        "d": (True, "etag changed"),
        "e": (True, "last_modified changed"),
        "f": (True, "no comparable validators"),
        "g": (False, "probe failed, keeping local copy"),
        "h": (None, "probe failed"),
    }
    strict = {r["name"]: r["changed"] for r in changes.detect_changes(probes, manifest, when_unverifiable=False).collect()}
    assert strict["f"] is False
    forced = changes.detect_changes(probes, manifest, force=True).collect()
    assert all(r["changed"] and r["reason"] == "forced" for r in forced)


def test_manifest_update_keeps_unlisted_rows(spark):
    probes, manifest = probes_and_manifest(spark)
    t = dt.datetime(2026, 11, 1)
    ingested = spark.createDataFrame([("d",), ("b",)], "name string")
    got = {r["name"]: r for r in changes.update_manifest(manifest, probes, ingested, t).collect()}
    assert set(got) == {"b", "c", "d", "e", "f"}
    assert got["d"]["etag"] == '"2"' and got["d"]["fetched_at"] == t
    assert got["c"]["etag"] == '"1"' and got["c"]["fetched_at"] is None


def test_quarantine_keeps_every_row_once(spark):
    vals = [None] * len(config.ZIP_METRICS)
    rows = [("731", "a, tx", "202609", *vals), ("123456", "b, tx", "202609", *vals), (None, None, "202609", *vals), ("00001", "c", "202613", *vals), ("00001", "c", "202609", *vals), ("00001", "c", "202609", *vals)]
    schema = "postal_code string, zip_name string, month_date_yyyymm string, " + ", ".join(f"{m} double" for m in config.ZIP_METRICS)
    raw = spark.createDataFrame(rows, schema)
    good, bad = changes.split_panel(raw)
    assert good.count() == 3 and bad.count() == 3
    assert sorted(r["reason"] for r in bad.collect()) == ["bad key", "bad month", "missing key"]
    assert clean_zip_panel(raw).count() == 6


def test_gzipped_tsv_tracker_export(spark, scratch):
    import gzip

    from marketheat.sources.panels import read_sales_panel

    cols = ["PERIOD_BEGIN"] + config.SALES_REQUIRED + ["LAST_UPDATED"]
    # Export lines made up for the test: a kept ZIP row, a metro row and a row of another property type.
    lines = ["\t".join(cols)]
    metrics = ["350000", "0.05", "30", "-2", "12", "0.1", "0.4", "1.01"]
    lines.append("\t".join(["2026-08-01", "2026-08-31", "30", "zip code", "Zip Code: 00731", "All Residential", *metrics, "2026-09-20 10:00:00"]))
    lines.append("\t".join(["2026-08-01", "2026-08-31", "30", "metro", "Some Metro, ST", "All Residential", *metrics, "2026-09-20 10:00:00"]))
    lines.append("\t".join(["2026-08-01", "2026-08-31", "30", "zip code", "Zip Code: 00731", "Townhouse", *metrics, "2026-09-20 10:00:00"]))
    path = os.path.join(scratch, "tracker.tsv.gz")
    with gzip.open(path, "wt") as f:
        f.write("\n".join(lines) + "\n")
    rows = read_sales_panel(spark, path).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["_zip"] == "00731" and r["_period"] == dt.date(2026, 8, 31) and r["period_duration"] == 30
    assert r["median_sale_price"] == 350000.0 and r["avg_sale_to_list"] == 1.01
