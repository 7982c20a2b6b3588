"""Readers of the monthly market panels: ZIP listings, county listings, sales.

Each reader checks the required columns first (failing with every missing
name), then returns a typed, normalised panel with one output row per input
row. Nothing is aggregated or de-duplicated here; repeated and restated
rows are resolved by the jobs that need to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat import config
from marketheat.functions.columns import as_double, normalize_zip, parse_iso_date, parse_period, zip_from_text
from marketheat.sources.files import open_source, require_columns

ZIP_PANEL_COLUMNS = ["_zip", "zip_name", "_period"] + config.ZIP_METRICS
COUNTY_PANEL_COLUMNS = ["county_fips", "county_name", "_period"] + config.COUNTY_METRICS
SALES_PANEL_COLUMNS = ["_zip", "_period", "period_duration", "last_updated"] + config.SALES_METRICS


def _doubles(raw: DataFrame, names: list[str], upper: bool = False) -> list:
    types = dict(raw.dtypes)
    out = []
    for m in names:
        src = m.upper() if upper else m
        out.append(as_double(src, text=types[src] == "string").alias(m))
    return out


def zip_panel_columns(raw: DataFrame) -> list:
    """The cleaned ZIP panel columns as expressions over a raw source."""
    return [
        normalize_zip("postal_code").alias("_zip"),
        F.col("zip_name").cast("string").alias("zip_name"),
        parse_period("month_date_yyyymm").alias("_period"),
        *_doubles(raw, config.ZIP_METRICS),
    ]


def clean_zip_panel(raw: DataFrame) -> DataFrame:
    """Typed ZIP panel: five-digit ``_zip``, month-start ``_period``, double metrics."""
    require_columns(raw, config.ZIP_REQUIRED, "zip_history")
    return raw.select(*zip_panel_columns(raw))


def clean_county_panel(raw: DataFrame) -> DataFrame:
    """Typed county panel; the county code is kept as received text."""
    require_columns(raw, config.COUNTY_REQUIRED, "county_history")
    return raw.select(
        F.col("county_fips").cast("string").alias("county_fips"),
        F.col("county_name").cast("string").alias("county_name"),
        parse_period("month_date_yyyymm").alias("_period"),
        *_doubles(raw, config.COUNTY_METRICS),
    )


def clean_sales_panel(raw: DataFrame) -> DataFrame:
    """All-residential ZIP rows of the sales tracker as a typed panel.

    The filters compare exact text, so they reach the Parquet scan as pushed
    predicates. Rows without a five-digit run in ``REGION`` or without a
    parseable ``PERIOD_END`` are dropped; restated rows all stay.
    """
    require_columns(raw, config.SALES_REQUIRED, "sales_tracker")
    kept = raw.where(
        (F.col("REGION_TYPE") == config.SALES_REGION_TYPE) & (F.col("PROPERTY_TYPE") == config.SALES_PROPERTY_TYPE)
    )
    has_updated = "LAST_UPDATED" in raw.columns
    typed = kept.select(
        zip_from_text("REGION").alias("_zip"),
        parse_iso_date("PERIOD_END").alias("_period"),
        F.col("PERIOD_DURATION").cast("string").try_cast("int").alias("period_duration"),
        (F.col("LAST_UPDATED").cast("timestamp") if has_updated else F.lit(None).cast("timestamp")).alias(
            "last_updated"
        ),
        *_doubles(raw, config.SALES_METRICS, upper=True),
    )
    return typed.where(F.col("_zip").isNotNull() & F.col("_period").isNotNull())


def read_zip_panel(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Open a landed ZIP listing source and return the cleaned panel."""
    return clean_zip_panel(open_source(spark, path, fmt))


def read_county_panel(spark: SparkSession, path: str, fmt: str | None = None, optional: bool = True):
    """Open the county source; when it is optional and absent, return None.

    Callers skip every county job on None.
    """
    try:
        raw = open_source(spark, path, fmt)
    except Exception as err:
        if optional and "PATH_NOT_FOUND" in str(err):
            return None
        raise
    return clean_county_panel(raw)


def read_sales_panel(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Open a landed sales-tracker export and return the filtered typed panel."""
    return clean_sales_panel(open_source(spark, path, fmt, sep="\t"))
