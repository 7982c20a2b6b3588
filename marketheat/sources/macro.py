"""Landed macro-series CSV files, parsed by position.

A file's first field is the date and its last field the value, whatever the
header calls them (some files carry a middle column); ``.`` is missing.
Files can arrive either as text files (one object per series, named
``<series_id>.csv``) or already split into ``(file_name, line_no, line)``
rows; both reach the same parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.functions.columns import parse_iso_date

SERIES_COLUMNS = ["series_id", "date", "value", "label", "freq", "units", "fetched_at"]


def lines_from_text_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` rows of landed text files.

    ``line_no`` is only used to drop the header, so any line whose first
    field is not a date (the header, notes, blank lines) is dropped later by
    the parser anyway; text files mark no header position, so the header is
    recognised by that rule.
    """
    df = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line")
    )
    return df


def parse_lines(lines: DataFrame) -> DataFrame:
    """``(series_id, date, value)`` of every line whose first field is a date."""
    fields = F.split(F.col("line"), ",")
    body = lines.where(F.col("line_no").isNull() | (F.col("line_no") != 0))
    value = F.trim(F.element_at(fields, -1))
    parsed = body.select(
        F.regexp_replace(F.col("file_name"), r"\.csv$", "").alias("series_id"),
        parse_iso_date(F.element_at(fields, 1)).alias("date"),
        F.when(value == ".", F.lit(None)).otherwise(value).try_cast("double").alias("value"),
    )
    return parsed.where(F.col("date").isNotNull()).withColumn(
        "value", F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value"))
    )


def load_macro_series(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observations of every catalogued series whose file landed, with labels.

    Files without a catalog entry are ignored; label defaults to the id and
    units to ``''``; ``fetched_at`` is one load time for every row.
    """
    cat = catalog.select(
        "series_id",
        F.coalesce(F.col("label"), F.col("series_id")).alias("label"),
        "freq",
        F.coalesce(F.col("units"), F.lit("")).alias("units"),
    )
    obs = parse_lines(lines).join(cat, on="series_id", how="inner")
    return obs.select(*SERIES_COLUMNS[:-1], F.current_timestamp().alias("fetched_at"))


def skipped_series(lines: DataFrame, catalog: DataFrame, loaded: DataFrame) -> DataFrame:
    """Catalogued series that gave no observation (no file, or no dated line)."""
    have = loaded.select("series_id").distinct()
    return catalog.select("series_id").join(have, on="series_id", how="left_anti")
