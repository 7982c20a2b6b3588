"""Side-table jobs: macro series, price indexes and demographics.

Each loader replaces the stored table at ``out`` (a new folder in the shared
storage by default) and returns what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketheat.operators import indicators
from marketheat.plans import inputs
from marketheat.session import run_folder
from marketheat.sources import demographics, macro, price_index
from marketheat.sources.sinks import write_table


class NoSeriesError(RuntimeError):
    """No catalogued macro series produced an observation."""


def load_macro_series(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse the landed macro files, attach catalog labels, and store the observations.

    Fails, and leaves the stored table alone, if no series remains. The ids of
    skipped series are stored in ``out``'s neighbour ``<out>_skipped``.
    """
    out = out or run_folder(spark, "macro-series")
    lines = inputs.raw(spark, data_dir, "macro_files")
    catalog = inputs.raw(spark, data_dir, "macro_catalog")
    series = macro.load_macro_series(lines, catalog)
    if series.isEmpty():
        raise NoSeriesError("no macro series has any observation")
    stored = write_table(series, out)
    write_table(macro.skipped_series(lines, catalog, stored), f"{out}_skipped")
    return stored


def skipped_macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued series skipped by the loader, by id."""
    lines = inputs.raw(spark, data_dir, "macro_files")
    catalog = inputs.raw(spark, data_dir, "macro_catalog")
    return macro.skipped_series(lines, catalog, macro.load_macro_series(lines, catalog))


def load_price_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    state = price_index.read_hpi_state(spark, f"{data_dir}/hpi_state.parquet")
    metro = price_index.read_hpi_metro(spark, f"{data_dir}/hpi_metro.parquet")
    index = price_index.combine_hpi(state, metro)
    return write_table(index, out or run_folder(spark, "price-index"))


def load_demographics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    result = demographics.load_demographics(inputs.raw(spark, data_dir, "acs_responses"))
    return write_table(result, out or run_folder(spark, "demographics"))


def latest_macro_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.latest_values(load_macro_series(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.series_coverage(load_macro_series(spark, data_dir), load_price_index(spark, data_dir))


def metro_movers(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return indicators.metro_movers(load_price_index(spark, data_dir), n)
