"""Markets that moved alike, against comparing all pairs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from marketheat.operators import twins
from marketheat.plans import inputs, price_moves
from tests.conftest import spark_rows, table_dir


def plain_twins(prices, n=10, min_months=24, min_overlap=0.8) -> dict:
    """Every pair's distance from the definition; ``prices`` maps markets to prices by month."""
    found = {}
    for a, own in prices.items():
        if len(own) < min_months:
            continue
        near = []
        for b, other in prices.items():
            both = own.keys() & other.keys()
            if a != b and both and len(both) >= min_overlap * len(own) - 1e-9:
                near.append((float(np.std([np.log(own[m]) - np.log(other[m]) for m in sorted(both)])), b, len(both)))
        found |= {(a, i + 1): t for i, t in enumerate(sorted(near)[:n])}
    return found


def assert_twins(rows, prices, **options):
    want = plain_twins(prices, **options)
    got = {(r[0], r[1]): (r[3], r[2], r[4]) for r in rows}
    assert got.keys() == want.keys() and len(rows) == len(want)
    for key, (distance, twin, months) in want.items():
        assert got[key][0] == pytest.approx(distance, abs=1e-9)
        if got[key][1] != twin:  # only rounding may swap two markets
            assert plain_distance(prices, key[0], got[key][1]) == pytest.approx(distance, abs=1e-9)
        else:
            assert got[key][2] == months


def plain_distance(prices, a, b):
    both = sorted(prices[a].keys() & prices[b].keys())
    return float(np.std([np.log(prices[a][m]) - np.log(prices[b][m]) for m in both]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_twins_of_listed_markets(spark, folder):
    path, prices = table_dir(folder), {}
    for market, ds, y in price_moves.listing_prices(inputs.zip_rows(spark, path)).collect():
        prices.setdefault(market, {})[ds] = y
    assert_twins(spark_rows(price_moves.market_twins(spark, path)), prices)


def test_words_leave_most_pairs_uncompared(spark):
    """Four kinds of trends with gaps, late starts and copies; small blocks, so that there are many words."""
    rng, prices = np.random.default_rng(4), {}
    months = [dt.date(2018 + m // 12, m % 12 + 1, 1) for m in range(96)]
    trends = np.cumsum(rng.normal(0, 0.05, (12, 96)), axis=1)
    for i in range(400):
        path = 1e5 * np.exp(trends[i % 12] + np.cumsum(rng.normal(0, 0.002, 96)))
        start = int(rng.integers(0, 70)) if i % 10 == 0 else 0
        prices[f"{i:03}"] = {m: float(p) for k, (m, p) in enumerate(zip(months, path, strict=True)) if k >= start and rng.random() > 0.01}
    prices |= {f"copy {i}": prices["001"] for i in range(15)}
    rows = [(market, m, p) for market, series in prices.items() for m, p in series.items()]
    found, compared = twins.market_twins(spark.createDataFrame(rows, "_zip string, ds date, y double"), n=5, block=8)
    assert_twins(spark_rows(found), prices, n=5)
    share = compared.first()
    assert share["compared"] < 0.4 * share["pairs"]


def test_no_and_single_markets(spark):
    one = spark.createDataFrame([("1", dt.date(2020, 1, 1), 5.0)], "_zip string, ds date, y double")
    for prices in (one, one.limit(0)):
        assert twins.market_twins(prices, min_months=1)[0].count() == 0
