"""The sales-based score history as it was known at each publication.

A vintage is what ``mine_sales_scores`` would have returned at the end of a
publication month. Each tracker row is assigned to the vintages that had
seen it and whose trailing window holds its period: about as many as the
window has months. So all vintages together cost one pass over the tracker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat import config
from marketheat.operators.scoring import cross_section, heat_score
from marketheat.operators.tracker import latest_publication
from marketheat.plans import inputs
from marketheat.session import materialize, run_folder
from marketheat.sources.sinks import read_table, replace_partitions

MONTH = "published_month"


def published_month(updated: str = "last_updated"):
    """First day of a publication's month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(updated) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_add(F.lit(dt.date(1970, 1, 1)), days), "month")


def sales_score_vintages(spark: SparkSession, data_dir: str, store: str | None = None, lookback: int = config.LOOKBACK) -> DataFrame:
    """Score every ZIP as of each publication month, free of later revisions.

    Every month replaces its own partition of ``store`` (a new folder by
    default), so later runs add months and keep those no longer published.
    """
    store = store or run_folder(spark, "sales-vintages")
    panel = inputs.sales_panel(spark, data_dir).where(F.col("last_updated").isNotNull()).withColumn("_seen", published_month())
    vintages, latest = [], None
    for month, newest in sorted(panel.groupBy("_seen").agg(F.max("_period")).collect()):  # a row per calendar month
        latest = max(latest or newest, newest)
        vintages.append((month, latest, inputs.months_before(latest, lookback - 1)))
    known = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(d).alias("through"), F.lit(c).alias("since")) for m, d, c in vintages])
    if vintages:
        had = F.filter(known, lambda v: (v["month"] >= F.col("_seen")) & (v["since"] <= F.col("_period")))
        rows = panel.select("*", F.explode(had).alias("_v")).select("*", F.col("_v.month").alias(MONTH), F.col("_v.through").alias("data_through")).drop("_v", "_seen")
        current = latest_publication(rows, [MONTH, "_zip", "_period", "period_duration"])
        by = [MONTH, "data_through"]
        xs = materialize(cross_section(current, "_zip", None, config.SALES_METRICS, 1, count_name="data_periods", by=by))
        replace_partitions(heat_score(xs, config.SALES_WEIGHTS, by=by), store, [MONTH])
    columns = [f"{MONTH} date", "_zip string", "data_through date", *[f"{m} double" for m in config.SALES_METRICS], "data_periods bigint", "heat_score double"]
    return read_table(spark, store, ", ".join(columns)).select(*[c.split()[0] for c in columns])
