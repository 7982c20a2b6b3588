"""A merged tracker table: one current row per grain, updated in place by partition.

The table is partitioned by the month of ``PERIOD_END`` (part of the grain,
so a grain never spans partitions). A merge reads only the partitions that
the incoming rows touch, resolves each grain to its latest publication, and
replaces just those partitions. Merging is idempotent: merging the same
rows again, or rows already merged, rewrites identical partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketheat import config
from marketheat.operators.tracker import current_rows
from marketheat.session import materialize
from marketheat.sources.sinks import read_table, replace_partitions

PART = "period_month"


def _part_col() -> F.Column:
    """``m`` and the month, so that no partition is ever read back as a number or date."""
    month = F.regexp_extract("PERIOD_END", r"^([0-9]{4}-[0-9]{2})", 1)
    return F.when(month != "", F.concat(F.lit("m"), month)).otherwise("none")


class MergedTable:
    """Latest-publication-wins table of tracker rows under ``root``."""

    def __init__(self, spark: SparkSession, root: str, grain: list[str] = config.TRACKER_GRAIN, updated: str = "LAST_UPDATED"):
        self.spark = spark
        self.root = root
        self.grain = list(grain)
        self.updated = updated

    def read(self, schema: StructType) -> DataFrame:
        """The current rows in the columns of ``schema``."""
        return self._stored(schema).drop(PART)

    def _stored(self, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.root, StructType([*schema.fields]).add(PART, "string"))

    def merge(self, incoming: DataFrame) -> None:
        """Insert new grains and replace a grain only by a later publication."""
        tagged = incoming.withColumn(PART, _part_col())
        # Months are few, so the touched ones are listed here and pruned from the stored table.
        touched = [r[0] for r in tagged.select(PART).distinct().collect()]
        old = self._stored(incoming.schema).where(F.col(PART).isin(touched))
        merged = current_rows(old.unionByName(tagged).drop(PART), self.grain, self.updated).withColumn(PART, _part_col())
        # The merge reads the partitions it replaces, so it is written out first.
        replace_partitions(materialize(merged), self.root, [PART])
