"""Macro indicators and price-index movers.

The latest value of a series, its change from the prior observation and
from a year earlier are three conditional maxima of ``(date, value)``
structs per series, relative to the series' last date. Only aggregates are
used (no per-series window), so a long daily series is combined map-side
and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.operators.reports import ranked


def latest_values(series: DataFrame) -> DataFrame:
    """Per series with a value: latest date and value, change, and year-ago change.

    Rows sharing a date are represented by their greatest value. The year-ago
    value is the latest one dated on or before the last date minus one
    calendar year (29 February steps back to 28 February), with no tolerance.
    """
    meta = series.groupBy("series_id").agg(
        F.any_value("label").alias("label"), F.any_value("freq").alias("freq"), F.any_value("units").alias("units")
    )
    obs = series.where(F.col("value").isNotNull()).groupBy("series_id", "date").agg(F.max("value").alias("value"))
    last = obs.groupBy("series_id").agg(F.max("date").alias("_last"))
    marked = obs.join(last, on="series_id")
    point = F.struct("date", "value")
    per = marked.groupBy("series_id").agg(
        F.max(F.when(F.col("date") == F.col("_last"), point)).alias("_cur"),
        F.max(F.when(F.col("date") < F.col("_last"), point)).alias("_prev"),
        F.max(F.when(F.col("date") <= F.add_months(F.col("_last"), -12), point)).alias("_ago"),
    )
    cur = F.col("_cur").getField("value")
    out = per.join(meta, on="series_id", how="left").select(
        "series_id",
        "label",
        "freq",
        "units",
        F.col("_cur").getField("date").alias("date"),
        cur.alias("value"),
        (cur - F.col("_prev").getField("value")).alias("change"),
        (cur - F.col("_ago").getField("value")).alias("change_1y"),
    )
    return out.orderBy("series_id")


def year_ago_change(series: DataFrame) -> DataFrame:
    """Per series: latest value minus the last value dated on or before one year earlier.

    A backward as-of lookup with no tolerance limit, written as a conditional
    maximum relative to each series' last date rather than a range join.
    """
    return latest_values(series).select("series_id", "date", "value", "change_1y")


def series_coverage(series: DataFrame, index: DataFrame) -> DataFrame:
    """Rows, non-null rows and first/last dates with data per macro series and index level."""
    macro = series.groupBy(F.col("series_id").alias("id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("non_null"),
        F.min(F.when(F.col("value").isNotNull(), F.col("date"))).alias("first_date"),
        F.max(F.when(F.col("value").isNotNull(), F.col("date"))).alias("last_date"),
    )
    hpi = index.groupBy(F.col("level").alias("id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("hpi").alias("non_null"),
        F.min(F.when(F.col("hpi").isNotNull(), F.col("period"))).alias("first_date"),
        F.max(F.when(F.col("hpi").isNotNull(), F.col("period"))).alias("last_date"),
    )
    return macro.select(F.lit("macro").alias("source"), "*").unionByName(
        hpi.select(F.lit("price_index").alias("source"), "*")
    )


def metro_movers(index: DataFrame, n: int = 15) -> DataFrame:
    """Top ``n`` metros by YoY change in the latest quarter that has changes."""
    metro = index.where((F.col("level") == "metro") & F.col("yoy_pct").isNotNull())
    latest = metro.agg(F.max("period").alias("_p"))
    rows = metro.join(latest, on=F.col("period") == F.col("_p"), how="left_semi")
    top = ranked(rows, [F.col("yoy_pct").desc(), F.col("place_id").asc()], n)
    return top.select("rank", "place", "place_id", "period", "hpi", "yoy_pct")
