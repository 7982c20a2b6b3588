"""Landed demographic API responses flattened to one row per ZIP.

A response is a JSON array of string arrays whose first array is the
header. Records are exploded and zipped with their header into a map, so
header order does not matter. When a ZIP appears in several responses the
one with the greatest batch id supplies it; that choice is a keyed
aggregate (``max`` of a struct led by the batch id), combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketheat import config
from marketheat.functions.columns import safe_ratio

MEASURES = list(config.ACS_VARIABLES.values())
DEMOGRAPHIC_COLUMNS = ["_zip"] + MEASURES + ["homeownership_rate"]


def responses_from_files(spark: SparkSession, path: str) -> DataFrame:
    """``(batch_id, response)`` from landed response files, one file per batch; the file landed last is the greatest."""
    df = spark.read.option("wholetext", True).text(path)
    return df.select(
        F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("batch_id"), F.col("value").alias("response")
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """One row per record: batch id, ZIP and the six measures as received (text)."""
    arr = F.from_json(F.col("response"), "array<array<string>>")
    parsed = responses.select("batch_id", arr.alias("_a"))
    recs = parsed.select(
        "batch_id",
        F.col("_a")[0].alias("_h"),
        F.explode(F.slice(F.col("_a"), 2, F.greatest(F.size("_a") - 1, F.lit(1)))).alias("_r"),
    ).where(F.size("_h") == F.size("_r"))
    m = recs.select("batch_id", F.map_from_arrays(F.col("_h"), F.col("_r")).alias("_m"))
    cols = [F.try_element_at(F.col("_m"), F.lit(code)).alias(name) for code, name in config.ACS_VARIABLES.items()]
    out = m.select("batch_id", F.try_element_at(F.col("_m"), F.lit(config.ACS_ZIP_FIELD)).alias("_zip"), *cols)
    return out.where(F.col("_zip").isNotNull())


def clean_demographics(df: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Measures as doubles (junk and sentinels below -1,000,000 as NULL) plus the ownership rate.

    The rate is owner-occupied over occupied units, added when both columns
    exist; it is NULL when either is NULL or there are no occupied units.
    """
    out = df
    for c in measures:
        v = F.col(c).cast("string").try_cast("double")
        out = out.withColumn(c, F.when(F.isnan(v) | (v < config.ACS_SENTINEL_FLOOR), F.lit(None).cast("double")).otherwise(v))
    if "owner_occupied_units" in df.columns and "occupied_housing_units" in df.columns:
        out = out.withColumn(
            "homeownership_rate", safe_ratio(F.col("owner_occupied_units"), F.col("occupied_housing_units"))
        )
    return out


def load_demographics(responses: DataFrame) -> DataFrame:
    """One cleaned row per ZIP with the homeownership rate."""
    flat = flatten_responses(responses)
    best = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in MEASURES])).alias("_b")
    per_zip = flat.groupBy("_zip").agg(best)
    out = per_zip.select("_zip", *[F.col("_b").getField(c).alias(c) for c in MEASURES])
    return clean_demographics(out).select(*DEMOGRAPHIC_COLUMNS)
