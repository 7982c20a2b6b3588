"""Physical-plan properties that matter at scale: pushdown, pruning, shuffles."""

from __future__ import annotations

import contextlib
import io
import re

from marketheat.operators import forecasting
from marketheat.operators.series import monthly_series
from marketheat.operators.tracker import latest_publication
from marketheat.plans import forecasts, inputs
from tests.conftest import table_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_trailing_window_cut_reaches_the_scan(spark):
    w = inputs.zip_window(spark, table_dir("sf0.01"), 3)
    p = plan(w)
    assert "GreaterThanOrEqual(month_date_yyyymm" in p


def test_sales_filters_are_pushed_and_columns_pruned(spark):
    p = plan(inputs.sales_panel(spark, table_dir("sf0.01")).select("_zip", "median_sale_price"))
    assert "EqualTo(REGION_TYPE,zip code)" in p and "EqualTo(PROPERTY_TYPE,All Residential)" in p
    assert "MEDIAN_LIST_PPSF" not in p


def test_latest_publication_collapses_copies_before_the_grain_window(spark):
    p = plan(latest_publication(inputs.sales_panel(spark, table_dir("sf0.01"))))
    tree = p.split("\n\n")[0]
    assert "Window" in tree and "HashAggregate" in tree
    assert tree.index("Window") < tree.rindex("HashAggregate")


def test_latest_publication_with_a_hot_group_of_copies(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    base = [("00731", dt.date(2026, 8, 31), 30, t1, 1.0)] * 300 + [("00731", dt.date(2026, 8, 31), 30, t2, 2.0)] * 300
    other = [(f"{i:05d}", dt.date(2026, 8, 31), 30, t1, float(i)) for i in range(1, 300)]
    df = spark.createDataFrame(base + other, "_zip string, _period date, period_duration int, last_updated timestamp, v double")
    got = latest_publication(df.repartition(8)).collect()
    assert len(got) == 300
    assert [r["v"] for r in got if r["_zip"] == "00731"] == [2.0]


def test_series_shuffle_once_by_market_after_monthly_preaggregation(spark):
    s = monthly_series(inputs.zip_rows(spark, table_dir("sf0.01")), "median_listing_price")
    p = plan(forecasting.trend_season_forecast(s).where("is_forecast = false"))
    by_market = re.findall(r"hashpartitioning\(_zip#\d+, \d+\)", p)
    assert len(set(by_market)) == 1
    assert "partial_avg" in p


def test_top_market_semijoin_is_broadcast(spark):
    p = plan(forecasts.history_of_top(spark, table_dir("sf0.01")))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_sales_window_cut_reaches_the_scan(spark):
    p = plan(inputs.sales_window(spark, table_dir("sf0.01"), 3))
    assert "GreaterThanOrEqual(PERIOD_END" in p


def test_cross_section_combines_map_side_before_one_market_shuffle(spark):
    from marketheat import config
    from marketheat.operators.scoring import cross_section

    w = inputs.zip_window(spark, table_dir("sf0.01"), 3)
    p = plan(cross_section(w, "_zip", "zip_name", config.ZIP_METRICS, 2))
    assert "partial_avg" in p and "partial_collect_set" in p
    assert len(set(re.findall(r"hashpartitioning\(_zip#\d+, \d+\)", p))) == 1
