"""Typed inputs of the jobs, opened from a folder of landed tables.

Every job takes the folder that holds the landed tables (one Parquet table
per source, named as the source) and opens what it needs through these
helpers, so each job reads its own sources and its work grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat import config
from marketheat.operators.history import latest_months
from marketheat.sources.files import open_source, table_path
from marketheat.sources.panels import (
    clean_county_panel,
    clean_sales_panel,
    clean_zip_panel,
    read_county_panel,
)


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return open_source(spark, table_path(data_dir, name))


def zip_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned ZIP panel, one row per landed row."""
    return clean_zip_panel(raw(spark, data_dir, "zip_history"))


def zip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP panel rows with a key and a period: the rows market jobs use."""
    return zip_panel(spark, data_dir).where(F.col("_zip").isNotNull() & F.col("_period").isNotNull())


def month_start_minus(d, months: int):
    """The first day of the month ``months`` before the month of ``d``."""
    n = d.year * 12 + d.month - 1 - months
    return d.replace(year=n // 12, month=n % 12 + 1, day=1)


def rows_since(raw_df: DataFrame, cleaner, key: str, cutoff) -> DataFrame:
    """Keyed panel rows with ``_period >= cutoff``, the cut also applied to the raw text.

    A month at or after the cut-off is written ``yyyymm`` (maybe with ``.0``),
    which sorts at or after the cut-off's ``yyyymm`` as text; so the raw
    predicate keeps every row the exact one keeps, and it reaches the Parquet
    scan, where row-group statistics skip older months.
    """
    text = cutoff.strftime("%Y%m")
    m = F.col("month_date_yyyymm")
    pre = raw_df.where(m >= text) if dict(raw_df.dtypes).get("month_date_yyyymm") == "string" else raw_df
    rows = cleaner(pre)
    return rows.where(F.col(key).isNotNull() & (F.col("_period") >= F.lit(cutoff)))


def latest_period(rows: DataFrame):
    return rows.agg(F.max("_period")).first()[0]


def zip_window(spark: SparkSession, data_dir: str, lookback: int) -> DataFrame:
    """ZIP panel rows of the trailing ``lookback`` months before the table-wide latest."""
    latest = latest_period(zip_rows(spark, data_dir))
    if latest is None:
        return zip_rows(spark, data_dir).where(F.lit(False))
    cutoff = month_start_minus(latest, lookback - 1)
    return rows_since(raw(spark, data_dir, "zip_history"), clean_zip_panel, "_zip", cutoff)


def months_before(d, months: int):
    """``d`` moved back by calendar months, the day clamped to the month's length."""
    import calendar

    n = d.year * 12 + d.month - 1 - months
    y, m = n // 12, n % 12 + 1
    return d.replace(year=y, month=m, day=min(d.day, calendar.monthrange(y, m)[1]))


def sales_window(spark: SparkSession, data_dir: str, lookback: int) -> DataFrame:
    """Sales panel rows of the trailing ``lookback`` months before the latest period end.

    The period is part of a tracker grain, so cutting before choosing each
    grain's latest publication gives the same rows and shuffles only the
    window. The cut also reaches the scan as text: ISO dates at or after the
    cut-off sort after it, and values that start below ``'0'`` (blank or
    space-padded) are kept for the exact parse.
    """
    source = raw(spark, data_dir, "sales_tracker")
    latest = clean_sales_panel(source).agg(F.max("_period")).first()[0]
    if latest is None:
        return clean_sales_panel(source).where(F.lit(False))
    cutoff = months_before(latest, lookback - 1)
    end = F.col("PERIOD_END")
    pre = source.where((end >= cutoff.isoformat()) | (end < "0"))
    return clean_sales_panel(pre).where(F.col("_period") >= F.lit(cutoff))


def county_window(spark: SparkSession, data_dir: str, lookback: int):
    rows = county_rows(spark, data_dir)
    if rows is None:
        return None
    latest = latest_period(rows)
    if latest is None:
        return rows.where(F.lit(False))
    cutoff = month_start_minus(latest, lookback - 1)
    return rows_since(raw(spark, data_dir, "county_history"), clean_county_panel, "county_fips", cutoff)


def county_panel(spark: SparkSession, data_dir: str):
    """The cleaned county panel, or None when the optional source is absent."""
    return read_county_panel(spark, table_path(data_dir, "county_history"))


def county_rows(spark: SparkSession, data_dir: str):
    panel = county_panel(spark, data_dir)
    if panel is None:
        return None
    return panel.where(F.col("county_fips").isNotNull() & F.col("_period").isNotNull())


def sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales_panel(raw(spark, data_dir, "sales_tracker"))


def zip_months(spark: SparkSession, data_dir: str, months: int, lookback: int = config.LOOKBACK) -> DataFrame:
    """ZIP panel rows that the snapshots of the ``months`` latest periods need; older ones aren't read."""
    return _months(raw(spark, data_dir, "zip_history"), zip_rows(spark, data_dir), clean_zip_panel, "_zip", months, lookback)


def county_months(spark: SparkSession, data_dir: str, months: int, lookback: int = config.LOOKBACK) -> DataFrame | None:
    """The same for counties; None when the optional source is absent."""
    rows = county_rows(spark, data_dir)
    if rows is None:
        return None
    return _months(raw(spark, data_dir, "county_history"), rows, clean_county_panel, "county_fips", months, lookback)


def _months(source: DataFrame, rows: DataFrame, cleaner, key: str, months: int, lookback: int) -> DataFrame:
    ends = latest_months(rows, months)
    return rows_since(source, cleaner, key, month_start_minus(ends[-1], lookback - 1)) if ends else rows.where(F.lit(False))
