"""Ingest jobs: check a landed market source, clean it, and store it once.

Each job fails before reading any row when the source lacks a required
column, naming every missing one. Storing the cleaned panel as Parquet
once means later jobs scan typed, column-pruned files instead of the raw
export (a gzipped tracker export is not splittable and is read by one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketheat.plans import inputs
from marketheat.session import run_folder
from marketheat.sources.sinks import write_table


def read_zip_panel(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The cleaned ZIP panel, one row per landed row; stored under ``out`` (a new folder by default)."""
    panel = inputs.zip_panel(spark, data_dir)
    return write_table(panel, out or run_folder(spark, "panel"))


def read_county_panel(spark: SparkSession, data_dir: str, out: str | None = None):
    """The cleaned county panel, or None (county jobs skipped) when the source is absent."""
    panel = inputs.county_panel(spark, data_dir)
    if panel is None:
        return None
    return write_table(panel, out or run_folder(spark, "panel"))


def read_sales_panel(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """All-residential ZIP rows of the tracker as a typed panel, converted once."""
    panel = inputs.sales_panel(spark, data_dir)
    return write_table(panel, out or run_folder(spark, "panel"))
