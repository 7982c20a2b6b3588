"""Resolving republished tracker rows to the current version of each grain.

The tracker restates a grain (region, period, duration, property type) in
every later publication and keeps the old rows. One hot region may be
restated in every publication, so the merge is an aggregate keyed by the
grain: partial aggregation combines a grain's versions map-side before
the shuffle instead of sending every version to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat import config


def latest_publication(
    panel: DataFrame,
    grain: list[str] = ("_zip", "_period", "period_duration"),
    updated: str = "last_updated",
) -> DataFrame:
    """Rows carrying their grain's greatest publication time; identical rows once.

    Several distinct rows of the latest publication all stay. Exact copies
    collapse map-side in the ``distinct`` first, so a group of copies never
    reaches one task; the window is then partitioned by the whole grain (a
    period is part of it), so a hot region is spread over its many grains
    and each window partition holds one row per distinct version.
    """
    w = Window.partitionBy(*grain)
    rows = panel.distinct()
    return rows.withColumn("_latest", F.max(updated).over(w)).where(
        F.col(updated).eqNullSafe(F.col("_latest"))
    ).drop("_latest")


def current_rows(
    rows: DataFrame,
    grain: list[str] = config.TRACKER_GRAIN,
    updated: str = "LAST_UPDATED",
) -> DataFrame:
    """One row per grain: the version with the greatest ``updated``, columns as received.

    Among distinct rows sharing the greatest time, the greatest by the other
    columns is kept, so the result is deterministic and re-merging it (or
    merging the same input twice) changes nothing.
    """
    others = [c for c in rows.columns if c not in grain and c != updated]
    best = F.max(F.struct(F.col(updated), *[F.col(c) for c in others])).alias("_best")
    merged = rows.groupBy(*grain).agg(best)
    return merged.select(*grain, *[F.col("_best").getField(c).alias(c) for c in [updated] + others]).select(
        *rows.columns
    )
