"""Phases, odd months, unbeaten markets and leading series against plain versions. All made-up values are for the test."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketheat import config
from marketheat.operators import leading, regimes, skyline, unusual
from marketheat.plans import inputs, mining, price_moves
from marketheat.plans.side_tables import load_macro_series
from tests.conftest import table_dir

FOLDERS = ["sf0.01", "odd"]


def residuals(x, y) -> float:
    return float(((y - np.polyval(np.polyfit(x - x[0], y, 1), x - x[0])) ** 2).sum())


def least_cost(x, y, min_points: int, penalty: float) -> float:
    """Of all divisions, none left out."""
    total = [0.0] + [math.inf] * len(x)
    for end in range(min_points, len(x) + 1):
        total[end] = min(total[s] + residuals(x[s:end], y[s:end]) + penalty for s in range(end - min_points + 1) if math.isfinite(total[s])) if end else 0
    return total[-1]


@pytest.mark.parametrize("seed", range(12))
def test_phases_cost_least(seed):
    rng = np.random.default_rng(seed)
    n, min_points, penalty = int(rng.integers(3, 70)), int(rng.integers(2, 8)), float(rng.choice([0.001, 0.02, 0.2]))
    x = np.sort(rng.choice(100, n, replace=False)).astype(float)
    y = np.cumsum(np.repeat(rng.normal(0, 0.03, 10), 7)[:n]) + rng.normal(0, 0.02, n)
    found = regimes.best_phases(x, y, min_points, penalty)
    if n < min_points:
        assert found == []
        return
    assert [a for a, _ in found] == [0, *[b for _, b in found[:-1]]] and found[-1][1] == n
    assert all(b - a >= min_points for a, b in found)
    assert sum(residuals(x[a:b], y[a:b]) + penalty for a, b in found) == pytest.approx(least_cost(x, y, min_points, penalty), abs=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_month_lies_in_one_phase(spark, folder):
    path = table_dir(folder)
    prices = price_moves.listing_prices(inputs.zip_rows(spark, path)).toPandas()
    got = price_moves.market_regimes(spark, path).toPandas()
    assert set(got["_zip"]) == {z for z, g in prices.groupby("_zip") if len(g) >= 6}
    for r in got.itertuples():
        own = prices[(prices["_zip"] == r._1) & (prices["ds"] >= r.start_ds) & (prices["ds"] <= r.end_ds)].sort_values("ds")
        x = np.array([d.year * 12 + d.month for d in own["ds"]], float)
        assert len(own) == r.points
        assert r.monthly_growth == pytest.approx(np.expm1(np.polyfit(x - x[0], np.log(own["y"]), 1)[0]), abs=1e-9)
    assert got.groupby("_zip")["points"].sum().to_dict() == {z: n for z, n in prices.groupby("_zip").size().items() if n >= 6}


def month(i: int) -> dt.date:
    return dt.date(2010 + i // 12, i % 12 + 1, 1)


def test_short_series_have_no_phases(spark):
    rows = [(z, month(m), 1e5 * 1.01**m) for z, n in (("long", 6), ("short", 5), ("single", 1)) for m in range(n)]
    got = regimes.growth_phases(spark.createDataFrame(rows, "_zip string, ds date, y double")).collect()
    assert [(r["_zip"], r["phase"], r["start_ds"], r["end_ds"], r["points"]) for r in got] == [("long", 1, month(0), month(5), 6)]
    assert got[0]["monthly_growth"] == pytest.approx(0.01)


def test_only_the_changed_month_is_unusual(spark):
    rng = np.random.default_rng(0)
    rows, changed = [], {}
    for i in range(60):
        n = int(rng.integers(60, 130))
        value = 500 + rng.uniform(-3, 5) * np.arange(n) + rng.normal(0, 30, 12)[np.arange(n) % 12]
        if i % 4:
            changed[str(i)] = int(rng.choice([0, n - 1, rng.integers(n)]))
            value[changed[str(i)]] *= rng.choice([0.8, 1.2, 0.001, 1000])
        rows += [(f"{i}{scale}", month(m), float(v * factor)) for scale, factor in (("", 1), ("x", 1234.5)) for m, v in enumerate(value)]
    series = spark.createDataFrame(rows, "_zip string, ds date, y double")
    flagged = {(r["_zip"], r["ds"]) for r in unusual.unusual_months(series).where("unusual").collect()}
    assert flagged == {(z + scale, month(m)) for z, m in changed.items() for scale in ("", "x")}


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_value_is_judged(spark, folder):
    path = table_dir(folder)
    got = price_moves.unusual_months(spark, path, metric="active_listing_count").toPandas()
    rows = inputs.zip_rows(spark, path).where("active_listing_count IS NOT NULL")
    assert len(got) == rows.select("_zip", "_period").distinct().count()
    for _, g in got.groupby("_zip"):
        assert g["expected"].isna().all() if len(g) < 24 else g["expected"].notna().all()
        assert g["unusual"].isna().all() == (len(g) < 24)
        if len(g) >= 24:
            off = (g["value"] - g["expected"]).abs()
            assert (g["unusual"] == ((off > 4 * 1.4826 * off.median()) & (off > 0.01 * g["expected"].abs()))).all()


def test_series_with_long_gaps(spark):
    rows = [("a", month(i), 100.0 + i) for i in [*range(12), *range(90, 110)]] + [("b", month(i * 12), 5.0) for i in range(30)] + [("c", month(0), 1.0)]
    got = unusual.unusual_months(spark.createDataFrame(rows, "_zip string, ds date, y double")).collect()
    assert len(got) == len(rows)
    assert all(math.isfinite(r["expected"]) for r in got if r["_zip"] != "c")
    assert not any(r["unusual"] for r in got if r["_zip"] == "b")


def beats(a, b) -> bool:
    return all(x >= y for x, y in zip(a, b, strict=True)) and a != b


@pytest.mark.parametrize("block", [7, 4096])
def test_unbeaten_rows(spark, block):
    rng = np.random.default_rng(2)
    points = [tuple(map(float, p)) for p in rng.integers(0, 9, (400, 4))]
    rows = [(i, *p) for i, p in enumerate([*points, *points[:200]])] + [(-1, 99.0, None, 99.0, 99.0)]
    signs = {"a": 1.5, "b": -1.0, "c": 0.2, "d": -3.0}
    signed = {i: (a, -b, c, -d) for i, a, b, c, d in rows[:-1]}
    expected = {i for i, p in signed.items() if not any(beats(q, p) for q in signed.values())}
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double")
    got = [r["id"] for r in skyline.undominated(df, signs, block).collect()]
    assert sorted(got) == sorted(expected)
    assert skyline.undominated(df.where("id < -1"), signs).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_undominated_markets(spark, folder):
    path = table_dir(folder)
    scored = mining.zip_scores_unclustered(spark, path).where("heat_score IS NOT NULL").collect()
    points = {r["_zip"]: tuple(r[f] * math.copysign(1, w) for f, w in config.LISTING_WEIGHTS.items()) for r in scored}
    expected = {z for z, p in points.items() if not any(beats(q, p) for q in points.values())}
    assert expected and {r["_zip"] for r in price_moves.undominated_markets(spark, path).collect()} == expected


def test_a_planted_lead_is_found_and_chance_is_not(spark):
    rng = np.random.default_rng(3)
    moves = {f"s{i}": rng.normal(0, 1, 120) for i in range(30)}
    followers = [("led", q, float(0.01 * moves["s7"][q - 3] + rng.normal(0, 0.003))) for q in range(3, 120)]
    followers += [(f"free{i}", q, float(rng.normal(0, 0.01))) for i in range(5) for q in range(120)] + [("flat", q, 0.25) for q in range(120)]
    left = spark.createDataFrame(followers, "state string, quarter int, change double")
    right = spark.createDataFrame([(s, q, float(v), 100.0) for s, x in moves.items() for q, v in enumerate(x)], "series_id string, quarter int, change double, level double")
    got = leading.with_discoveries(leading.lagged_correlations(left, right)).toPandas()
    assert len(got) == 6 * 30 * 8
    planted = got[(got["state"] == "led") & (got["series_id"] == "s7") & (got["lag"] == 3)].iloc[0]
    assert planted["leads"] and planted["pairs"] == 117
    # The step-up rule, written out.
    p = [math.erfc(abs(math.atanh(r)) * math.sqrt(n - 3) / math.sqrt(2)) for r, n in zip(got["correlation"], got["pairs"], strict=True)]
    passed = [v for k, v in enumerate(sorted(p), 1) if v <= 0.05 * k / len(p)]
    assert got["leads"].tolist() == [v <= max(passed) for v in p]
    assert got["leads"].sum() < 10
    assert leading.with_discoveries(leading.lagged_correlations(left.where("state = 'flat'"), right)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_leading_series_are_plain_correlations(spark, folder):
    path = table_dir(folder)
    index = {(r["place"], r["year"] * 4 + r["quarter"]): r["hpi"] for r in inputs.raw(spark, path, "hpi_state").collect() if (r["hpi"] or 0) > 0}
    growth = {(s, q): math.log(v / index[s, q - 1]) for (s, q), v in index.items() if (s, q - 1) in index}
    values = {}
    for r in load_macro_series(spark, path).where(F.col("value").isNotNull()).collect():
        values.setdefault((r["series_id"], r["date"].year * 4 + (r["date"].month + 2) // 3), []).append(r["value"])
    means = {k: sum(v) / len(v) for k, v in values.items()}
    changes = {(s, q): v - means[s, q - 1] for (s, q), v in means.items() if (s, q - 1) in means}
    got = price_moves.leading_series(spark, path).collect()
    assert len({(r["state"], r["series_id"], r["lag"]) for r in got}) == len(got) > 0
    for r in got[::97]:
        pairs = [(changes[r["series_id"], q - r["lag"]], g) for (s, q), g in growth.items() if s == r["state"] and (r["series_id"], q - r["lag"]) in changes]
        assert r["pairs"] == len(pairs) >= 20
        assert r["correlation"] == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1], abs=1e-9)
