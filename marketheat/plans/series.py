"""Series views of the listing panels for charts and seasonal analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketheat.operators import series
from marketheat.plans import inputs


def market_series_slice(
    spark: SparkSession, data_dir: str, metric: str = "median_listing_price", markets=None, start=None, end=None
) -> DataFrame:
    """Non-null values of one metric for chosen ZIPs within an inclusive date range."""
    return series.series_slice(inputs.zip_rows(spark, data_dir), metric, markets, start, end)


def county_trend(
    spark: SparkSession, data_dir: str, metric: str = "median_listing_price", counties=None, start=None, end=None
):
    """Non-null values of one metric over time for chosen counties."""
    rows = inputs.county_rows(spark, data_dir)
    if rows is None:
        return None
    return series.series_slice(rows, metric, counties, start, end, key="county_fips", extra=["county_name"])


def seasonal_profile(spark: SparkSession, data_dir: str, metric: str = "median_listing_price") -> DataFrame:
    return series.seasonal_profile(market_series_slice(spark, data_dir, metric))


def yoy_change(
    spark: SparkSession, data_dir: str, metric: str = "median_listing_price", markets=None, start=None, end=None, last_n: int | None = None
) -> DataFrame:
    """Each market's value twelve points earlier, difference and ratio.

    ``markets``, ``start`` and ``end`` choose the series, in which the lag
    counts; ``last_n`` keeps each market's latest points only.
    """
    points = market_series_slice(spark, data_dir, metric, markets, start, end)
    return series.yoy_change(series.monthly_series(points, "value", period="ds"), last_n=last_n)
