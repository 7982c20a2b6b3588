"""Opening landed sources and checking their columns before any work.

A source is a Parquet table or a delimited text file with a header. Text
files are read with every column as a string (a CSV schema binds by
position, so names are matched afterwards); typing happens in the cleaning
step with lenient casts.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession


class SchemaError(ValueError):
    """A source lacks required columns; the message names every one."""

    def __init__(self, source: str, missing: list[str]):
        self.source = source
        self.missing = list(missing)
        super().__init__(f"{source} is missing required columns: {', '.join(self.missing)}")


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def open_source(spark: SparkSession, path: str, fmt: str | None = None, sep: str | None = None) -> DataFrame:
    """A landed source as a DataFrame, format taken from the name unless given.

    ``.csv``, ``.tsv`` and ``.txt``, with or without a part number (``.tsv000``)
    and gzip, are read as header text with string columns; anything else as Parquet. Gzip is not splittable, so a
    large gzipped export should be converted to Parquet once.
    """
    text = re.search(r"\.(csv|tsv|txt)\d*(\.gz)?$", path.lower())
    fmt = fmt or ("csv" if text else "parquet")
    if fmt == "csv":
        sep = sep or ("\t" if text and text[1] == "tsv" else ",")
        return spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)
    return spark.read.format(fmt).load(path)


def missing_columns(columns: list[str], required: list[str]) -> list[str]:
    """Required names absent from ``columns``, in the order required; exact case."""
    have = set(columns)
    return [c for c in required if c not in have]


def require_columns(df: DataFrame, required: list[str], source: str) -> DataFrame:
    """Fail naming every missing required column; extra columns are allowed."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise SchemaError(source, missing)
    return df
