"""Writing result tables.

A result table is replaced as a whole; a partitioned table (the snapshot
history, the merged tracker) is written with dynamic partition overwrite,
so only the partitions present in the new data are replaced. A plan must
never overwrite a path it is reading: callers that rewrite partitions they
read first materialise the new rows elsewhere.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for.

    The rows of a partition are brought together first, so each gets few
    files; a partition with many rows is still split over several tasks.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The stored table at ``path``; without any rows if nothing was stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on whatever storage holds it; only for folders that the same run made."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)
