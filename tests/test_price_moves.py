"""The matched index against a dense least-squares fit, and its law."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from marketheat.operators.matched_index import matched_index
from marketheat.plans import inputs, price_moves
from tests.conftest import table_dir


def month(i: int) -> dt.date:
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_is_the_least_squares_fit(spark, folder):
    path = table_dir(folder)
    got = price_moves.matched_market_index(spark, path).toPandas()
    rows = inputs.zip_rows(spark, path)
    prices = price_moves.listing_prices(rows).join(price_moves.market_states(rows), "_zip").toPandas()
    assert len(got) == len(prices[["state", "ds"]].drop_duplicates())
    for state, g in prices.groupby("state"):
        markets, months = sorted(g["_zip"].unique()), sorted(g["ds"].unique())
        design = np.zeros((len(g), len(markets) + len(months)))
        design[np.arange(len(g)), [markets.index(z) for z in g["_zip"]]] = 1
        design[np.arange(len(g)), [len(markets) + months.index(d) for d in g["ds"]]] = 1
        effects = dict(zip(months, np.linalg.lstsq(design, np.log(g["y"].to_numpy()), rcond=None)[0][len(markets) :], strict=True))
        for r in got[got["state"] == state].itertuples():
            assert r.price_index == pytest.approx(100 * np.exp(effects[r.ds] - effects[r.base_ds]), rel=1e-9)
            assert r.markets == (g["ds"] == r.ds).sum()


def test_entering_and_leaving_markets_dont_move_the_index(spark):
    """Prices follow one factor a month; cheap and dear markets come and go; two sets of months share no market."""
    rng = np.random.default_rng(1)
    factor = np.exp(np.cumsum(rng.normal(0, 0.05, 30)))
    spans = [(i, range(*sorted(rng.choice(20, 2, replace=False)))) for i in range(25)] + [(50, range(0, 20, 3)), (90, range(22, 30)), (91, [25, 29])]
    rows = [("tx", str(i), month(m), float(factor[m] * 10_000 * (1 + i))) for i, months in spans for m in months] + [("ok", "x", month(3), 5e5)]
    got = {(r["state"], r["ds"]): r for r in matched_index(spark.createDataFrame(rows, "state string, zip string, ds date, y double"), "state", "zip").collect()}
    assert len(got) == len({(r[0], r[2]) for r in rows})
    for (state, ds), r in got.items():
        at = (ds.year - 2020) * 12 + ds.month - 1
        base = 3 if state == "ok" else 0 if at < 20 else 22
        assert r["base_ds"] == month(base)
        assert r["price_index"] == pytest.approx(100 * factor[at] / factor[base])


def test_no_prices(spark):
    assert matched_index(spark.createDataFrame([], "state string, zip string, ds date, y double"), "state", "zip").count() == 0
