"""Reconciled forecasts: least squares on the tree, sums that agree, and stored accuracy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from marketheat.operators.reconciling import reconcile
from marketheat.plans import hierarchy
from tests.conftest import table_dir


def test_reconciled_values_are_the_least_squares_solution(spark):
    rng, ds = np.random.default_rng(2), dt.date(2026, 1, 1)
    leaves = [(s, f"{s}{i}", ds, float(rng.normal(10, 3))) for s, n in (("a", 1), ("b", 4), ("c", 7)) for i in range(n)]
    states = [("a", ds, 30.0), ("b", ds, 5.0)]  # the third state has no forecast of its own
    frames = [spark.createDataFrame(leaves, "state string, _zip string, ds date, base double"), spark.createDataFrame(states, "state string, ds date, base double"), spark.createDataFrame([(ds, 150.0)], "ds date, base double")]
    got = reconcile(frames, hierarchy.KEYS)
    sums = np.vstack([np.eye(12), [[leaf[0] == s for leaf in leaves] for s in "ab"], np.ones(12)]).astype(float)
    base = np.array([leaf[3] for leaf in leaves] + [30, 5, 150])
    weight = 1 / np.sqrt(sums.sum(axis=1))
    want = np.linalg.lstsq(sums * weight[:, None], base * weight, rcond=None)[0]
    found = {r["_zip"]: r["yhat"] for r in got[0].collect()}
    assert [found[leaf[1]] for leaf in leaves] == pytest.approx(want)
    assert {r["state"]: r["yhat"] for r in got[1].collect()} == pytest.approx({"a": want[0], "b": want[1:5].sum(), "c": want[5:].sum()})
    assert got[2].first()["yhat"] == pytest.approx(want.sum())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_levels_add_up(spark, scratch, folder):
    got = hierarchy.reconciled_forecasts(spark, table_dir(folder), scratch).toPandas()
    assert not got.duplicated(["level", "id", "ds"]).any() and got["ds"].nunique() == 12
    assert (got.groupby(["level", "id"]).size() == 12).all() and not got.isna().any().any()
    totals = got.groupby(["level", "ds"])["yhat"].sum().unstack(0)
    for level in hierarchy.LEVELS[:2]:
        assert totals[level].to_numpy() == pytest.approx(totals["nation"].to_numpy())
    accuracy = spark.read.parquet(f"{scratch}/accuracy").toPandas().set_index("level")
    assert set(accuracy.index) == set(hierarchy.LEVELS) and accuracy.notna().all().all()
    assert (accuracy["error_after"] < 0.5).all()
    skipped = {r["_zip"] for r in spark.read.parquet(f"{scratch}/skipped_markets").collect()}
    assert not skipped & set(got.loc[got["level"] == "zip", "id"])


def test_gaps_in_sums_take_the_nearest_earlier_value(spark):
    months = [dt.date(2026, m, 1) for m in range(1, 6)]
    points = [("1", "tx", months[1], 10.0), ("1", "tx", months[3], 20.0), ("2", "tx", months[2], 1.0), ("3", "ok", months[0], 5.0)]
    sums = hierarchy._level_sums(spark.createDataFrame(points, "_zip string, state string, ds date, y double"), months[4])
    got = {(r["level"], r["id"], r["ds"].month): r["value"] for r in sums.where("level != 'zip'").collect()}
    assert got == {("state", "tx", m): v for m, v in zip(range(2, 6), [11, 11, 21, 21])} | {("state", "ok", m): 5 for m in range(1, 6)} | {("nation", "all", m): v for m, v in zip(range(1, 6), [16, 16, 16, 26, 26])}
