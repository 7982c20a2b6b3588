"""Snapshot history: idempotent upserts, retention, momentum, backfill."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketheat import config
from marketheat.operators import history
from marketheat.plans import incremental, inputs, mining
from tests.conftest import table_dir

FEATS = config.SNAPSHOT_FEATURES


def scores_frame(spark, rows):
    """rows: (_zip, zip_name, a) -> a cross-section with every snapshot column."""
    full = [(z, n, *[a] * len(FEATS), None) for z, n, a in rows]
    schema = "_zip string, zip_name string, " + ", ".join(f"{f} double" for f in FEATS) + ", heat_score double"
    return spark.createDataFrame(full, schema)


def test_rerun_of_a_month_replaces_it(spark, scratch):
    store = history.SnapshotStore(spark, os.path.join(scratch, "h"))
    s = scores_frame(spark, [("00001", "a, tx", 1.0), ("00002", "b, tx", 2.0), ("00003", "c, tx", 3.0)])
    for _ in range(2):
        store.record(history.snapshot_rows(s, dt.date(2026, 5, 1)))
    got = store.read()
    assert got.count() == 3 and got.select("data_through").distinct().count() == 1


def test_retention_drops_oldest_months(spark, scratch):
    store = history.SnapshotStore(spark, os.path.join(scratch, "h"))
    s = scores_frame(spark, [("00001", "a, tx", 1.0)])
    for m in (3, 4, 5):
        store.record(history.snapshot_rows(s, dt.date(2026, m, 1)))
    store.retain(2)
    months = sorted(r[0] for r in store.read().select("data_through").distinct().collect())
    assert months == [dt.date(2026, 4, 1), dt.date(2026, 5, 1)]
    assert sorted(f for f in os.listdir(os.path.join(scratch, "h")) if "=" in f) == ["data_through=2026-04-01", "data_through=2026-05-01"]


def test_months_of_earlier_runs_are_hidden_not_deleted(spark, scratch):
    s = scores_frame(spark, [("00001", "a, tx", 1.0)])
    for m in (3, 4, 5):
        store = history.SnapshotStore(spark, os.path.join(scratch, "h"))
        store.record(history.snapshot_rows(s, dt.date(2026, m, 1)))
        store.retain(1)
        assert [r["data_through"] for r in store.read().collect()] == [dt.date(2026, m, 1)]
    assert os.path.exists(os.path.join(scratch, "h", "data_through=2026-03-01"))


def test_retention_needs_one_month(spark, scratch):
    with pytest.raises(ValueError):
        history.retain_rows(scores_frame(spark, []).withColumn("data_through", F.current_date()), 0)


def test_single_snapshot_has_no_momentum(spark):
    s = history.snapshot_rows(scores_frame(spark, [("00001", "a, tx", 1.0)]), dt.date(2026, 5, 1))
    assert history.momentum(s).count() == 0


def test_momentum_worked_by_hand(spark):
    # One feature scored over both months together: 2, 4, 6 in March and 6, 2, 8 in April, clipped to 2 and 7.9.
    weights = {"median_listing_price_yy": 1.0}
    march = history.snapshot_rows(scores_frame(spark, [("20001", "a, ut", 2.0), ("20002", "b, ut", 4.0), ("20003", "gone, ut", 6.0)]), dt.date(2026, 3, 1))
    april = history.snapshot_rows(scores_frame(spark, [("20001", "a, ut", 6.0), ("20002", "b, ut", 2.0), ("20004", "new, ut", 8.0)]), dt.date(2026, 4, 1))
    older = history.snapshot_rows(scores_frame(spark, [("20001", "a, ut", 900.0)]), dt.date(2026, 2, 1))
    moves = {r["_zip"]: r for r in history.momentum(march.unionByName(april).unionByName(older), weights).collect()}
    assert set(moves) == {"20001", "20002"}
    assert round(moves["20001"]["delta"], 3) == round(100 * 4 / 5.9, 3)
    assert round(moves["20002"]["delta"], 3) == round(-100 * 2 / 5.9, 3)
    assert {r["prev_through"] for r in moves.values()} == {dt.date(2026, 3, 1)}


def test_top_movers_flags_gainers_and_ignores_missing(spark):
    rows = [(f"0000{i}", "x, tx", 0.0, float(i), float(i), dt.date(2026, 5, 1), dt.date(2026, 6, 1)) for i in range(6)]
    rows.append(("00009", "y, tx", None, None, None, dt.date(2026, 5, 1), dt.date(2026, 6, 1)))
    moves = spark.createDataFrame(rows, "_zip string, zip_name string, heat_score_prev double, heat_score_latest double, delta double, prev_through date, latest_through date")
    got = {r["_zip"]: r["is_gainer"] for r in history.top_movers(moves, 2).collect()}
    assert got == {"00005": True, "00004": True, "00000": False, "00001": False}


def test_backfill_matches_scoring_each_cut(spark):
    rows = inputs.zip_rows(spark, table_dir("sf0.01"))
    snaps = history.backfill_snapshots(rows, months=2)
    months = sorted(r[0] for r in snaps.select("data_through").distinct().collect())
    assert len(months) == 2
    for m in months:
        want = {r["_zip"]: r["heat_score"] for r in mining.zip_scores(rows.where(F.col("_period") <= F.lit(m))).collect()}
        got = {r["_zip"]: r["heat_score"] for r in snaps.where(F.col("data_through") == F.lit(m)).collect()}
        assert set(got) == set(want)
        for k in want:
            assert (got[k] is None and want[k] is None) or abs(got[k] - want[k]) < 1e-9


def test_backfill_store_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "h")
    a = incremental.backfill_score_history(spark, table_dir("sf0.001"), months=3, store=path).count()
    b = incremental.backfill_score_history(spark, table_dir("sf0.001"), months=3, store=path).count()
    assert a == b > 0


def test_mining_run_writes_scores_and_its_month_once(spark, scratch):
    path = table_dir("sf0.001")
    for _ in range(2):
        stored = mining.mine_zip_scores(spark, path, scratch)
    hist = history.SnapshotStore(spark, os.path.join(scratch, "score_history")).read()
    latest = inputs.zip_rows(spark, path).agg(F.max("_period")).first()[0]
    assert [r[0] for r in hist.select("data_through").distinct().collect()] == [latest]
    assert hist.count() == stored.count() > 0
