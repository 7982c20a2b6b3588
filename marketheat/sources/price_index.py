"""Quarterly house price indexes: the state and metro layouts, stacked.

Both landed files are headerless, so text files are read with an explicit
schema (columns bound by position). The metro file's change column is in
percentage points between parentheses whatever the sign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat.functions.columns import parse_paren_pct

STATE_SCHEMA = "place string, year int, quarter int, hpi double"
METRO_SCHEMA = "place string, place_id bigint, year int, quarter int, hpi double, yoy_pct_raw string"
INDEX_COLUMNS = ["level", "place", "place_id", "year", "quarter", "period", "hpi", "yoy_pct"]


def read_hpi_state(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.schema(STATE_SCHEMA).option("header", False).csv(path)


def read_hpi_metro(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.schema(METRO_SCHEMA).option("header", False).option("quote", '"').csv(path)


def quarter_start(year: str = "year", quarter: str = "quarter"):
    return F.make_date(F.col(year), F.col(quarter) * 3 - 2, F.lit(1))


def combine_hpi(state: DataFrame, metro: DataFrame) -> DataFrame:
    """Both levels in one table with string ids and quarter start dates."""
    s = state.select(
        F.lit("state").alias("level"),
        F.col("place"),
        F.col("place").alias("place_id"),
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        quarter_start().alias("period"),
        F.col("hpi").cast("double").alias("hpi"),
        F.lit(None).cast("double").alias("yoy_pct"),
    )
    m = metro.select(
        F.lit("metro").alias("level"),
        F.col("place"),
        F.col("place_id").cast("bigint").cast("string").alias("place_id"),
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        quarter_start().alias("period"),
        F.col("hpi").cast("double").alias("hpi"),
        parse_paren_pct("yoy_pct_raw").alias("yoy_pct"),
    )
    return s.unionByName(m)
