"""Market studies, the report's reuse of stored results, and stored vintages."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marketheat.plans import inputs, market_report, mining, series, signals, vintages
from tests.conftest import same_rows, spark_rows, table_dir


def test_unchanged_sources_are_not_scored_again(spark, scratch, monkeypatch):
    path = table_dir("sf0.001")
    first = spark_rows(market_report.market_report(spark, path, scratch))
    sections = {r[0] for r in first}
    assert sections == {"markets", "counties", "movers", "metros", "macro"}
    monkeypatch.setattr(market_report, "build_market_tables", lambda *a: (_ for _ in ()).throw(AssertionError("scored again")))
    same_rows(spark_rows(market_report.market_report(spark, path, scratch)), first)
    for name in ("cluster_summary", "forecast_section/forecasts", "backtest_section/backtest"):
        assert os.path.isdir(os.path.join(scratch, name))


def test_last_vintage_is_the_current_sales_score(spark, scratch):
    path = table_dir("sf0.01")
    for _ in range(2):
        found = vintages.sales_score_vintages(spark, path, scratch)
    last = found.where(F.col("published_month") == F.lit(found.agg(F.max("published_month")).first()[0]))
    same_rows(spark_rows(last.drop("published_month", "data_through")), spark_rows(mining.mine_sales_scores(spark, path)))


def test_study_of_chosen_markets_and_months(spark):
    path = table_dir("sf0.01")
    keys = [r[0] for r in inputs.zip_rows(spark, path).groupBy("_zip").count().orderBy(F.desc("count"), "_zip").limit(2).collect()]
    start, end = dt.date(2020, 1, 1), dt.date(2023, 12, 1)
    got = signals.market_deep_dive(spark, path, keys, "pending_ratio", start, end).toPandas()
    past, ahead = got[~got.is_forecast], got[got.is_forecast]
    assert set(got["_zip"]) == set(keys) and past.ds.min() >= start and past.ds.max() <= end
    assert ahead.groupby("_zip").size().tolist() == [12, 12] and ahead.value.isna().all()
    assert ((got.yhat_lower <= got.yhat) & (got.yhat <= got.yhat_upper)).all()
    want = series.yoy_change(spark, path, "pending_ratio", keys, start, end)
    same_rows(spark_rows(want), [tuple(r) for r in past[want.columns].astype(object).where(past[want.columns].notna(), None).values])


def test_short_series_have_no_fit(spark):
    got = signals.market_deep_dive(spark, table_dir("sf0.01"), start=dt.date(2024, 1, 1), end=dt.date(2024, 6, 1)).collect()
    assert 0 < len(got) <= 6 and all(r["yhat"] is None and not r["is_forecast"] for r in got)


def test_both_models_are_compared_on_every_market(spark, scratch):
    got = signals.learned_forecast_accuracy(spark, table_dir("sf0.01"), scratch).toPandas()
    assert len(got) > 10 and got.learned_mape.median() <= 1.5 * got.exact_mape.median()
    assert os.path.isdir(os.path.join(scratch, "skipped_markets"))
