"""Per-market time series: slices, year-over-year lags, holdout splits.

A market's series has one point per month holding a value: the mean of that
month's non-null values. It is built by a ``(key, month)`` aggregation, so
repeated rows of a hot market are combined map-side before any per-market
shuffle; per-market windows then see at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketheat.functions.columns import safe_ratio


def monthly_series(rows: DataFrame, metric: str, key: str = "_zip", period: str = "_period") -> DataFrame:
    """``(key, ds, y)``: one point per month with a value, ``y`` the month's mean."""
    return (
        rows.where(F.col(metric).isNotNull())
        .groupBy(key, F.col(period).alias("ds"))
        .agg(F.avg(metric).alias("y"))
    )


def series_slice(
    rows: DataFrame,
    metric: str,
    keys: list[str] | None = None,
    start=None,
    end=None,
    key: str = "_zip",
    period: str = "_period",
    extra: list[str] | None = None,
) -> DataFrame:
    """Non-null values of one metric for chosen markets in an inclusive date range.

    Every condition is a plain predicate, so Catalyst pushes what it can to
    the scan. Repeated rows stay.
    """
    cond = F.col(metric).isNotNull()
    if keys:
        cond = cond & F.col(key).isin(list(keys))
    if start is not None:
        cond = cond & (F.col(period) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(period) <= F.lit(end).cast("date"))
    return rows.where(cond).select(key, *(extra or []), F.col(period).alias("ds"), F.col(metric).alias("value"))


def seasonal_profile(points: DataFrame, ds: str = "ds") -> DataFrame:
    """Year, month number and English month abbreviation of every point."""
    return points.select(
        "*",
        F.year(ds).alias("year"),
        F.month(ds).alias("month"),
        F.date_format(ds, "MMM").alias("month_name"),
    )


def yoy_change(series: DataFrame, lag: int = 12, key: str = "_zip", y: str = "y", last_n: int | None = None) -> DataFrame:
    """Value ``lag`` points earlier (points, not months), difference and ratio.

    With ``last_n``, only each market's latest ``last_n`` points are returned
    (the lag still looks back over the whole series).
    """
    w = Window.partitionBy(key).orderBy("ds")
    prev = F.lag(y, lag).over(w)
    out = series.select(key, "ds", F.col(y).alias("value"), prev.alias("prev_year"))
    if last_n is not None:
        back = Window.partitionBy(key).orderBy(F.col("ds").desc())
        out = out.withColumn("_back", F.row_number().over(back)).where(F.col("_back") <= last_n).drop("_back")
    delta = F.col("value") - F.col("prev_year")
    return out.select(
        key, "ds", "value", "prev_year", delta.alias("yoy_delta"), safe_ratio(delta, F.col("prev_year")).alias("yoy_pct")
    )


def holdout_split(
    series: DataFrame, horizon: int = 6, min_history: int = 30, key: str = "_zip"
) -> DataFrame:
    """Mark each market's last ``horizon`` points as the test set.

    Markets with fewer than ``min_history + horizon`` points are left out.
    """
    w = Window.partitionBy(key)
    back = Window.partitionBy(key).orderBy(F.col("ds").desc())
    out = series.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("_back", F.row_number().over(back))
    out = out.where(F.col("_n") >= min_history + horizon)
    return out.select(key, "ds", "y", (F.col("_back") <= horizon).alias("is_test"))


def point_counts(series: DataFrame, key: str = "_zip") -> DataFrame:
    return series.groupBy(key).agg(F.count(F.lit(1)).alias("points"))


def month_index(ds: Column, origin: Column) -> Column:
    """Whole months from ``origin`` to ``ds`` (both month starts)."""
    return (F.year(ds) - F.year(origin)) * 12 + (F.month(ds) - F.month(origin))
