"""Forecasts of a tree of series, made to add up.

Every series has a forecast of its own. The reconciled values are those that
add up and stray least from them, a series counting the less the more leaves
it sums. One pass up the tree combines each forecast with the sum of what lies
below it, and one pass down hands each difference on, so no equation system
is built however many series there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.session import materialize


def reconcile(bases: list[DataFrame], keys: list[list[str]]) -> list[DataFrame]:
    """The values that minimise the sum of ``(yhat - base)² / leaves`` over all series and add up.

    ``bases`` holds a frame for each level, leaves first, with its ``keys``,
    ``ds`` and ``base``. Each level's keys are among those of the level below,
    and the top may have none. A sum without a base of its own (no row, or
    null) just takes what lies below. Returns the levels in the same order
    with ``yhat`` added, for every month that the leaves have.
    """
    levels = [bases[0].select(*keys[0], "ds", "base", F.col("base").alias("estimate"), F.lit(1.0).alias("spread"), F.lit(1).alias("leaves"))]
    for base, key in zip(bases[1:], keys[1:], strict=True):
        at = [*key, "ds"]
        below = levels[-1].groupBy(*at).agg(F.sum("estimate").alias("below"), F.sum("spread").alias("spread_below"), F.sum("leaves").alias("leaves"))
        trust = F.when(F.col("base").isNull(), 0.0).otherwise(F.col("spread_below") / (F.col("spread_below") + F.col("leaves")))
        estimate = F.col("below") + trust * (F.coalesce("base", F.lit(0.0)) - F.col("below"))
        level = below.join(base.select(*at, "base"), at, "left").withColumn("estimate", estimate)
        levels.append(materialize(level.withColumn("spread", F.col("spread_below") * (1 - trust))))
    done = [levels[-1].withColumn("yhat", F.col("estimate"))]
    for level, key in zip(levels[-2::-1], keys[:0:-1], strict=True):
        above = done[0].select(*key, "ds", ((F.col("yhat") - F.col("below")) / F.col("spread_below")).alias("short"))
        done.insert(0, level.join(above, [*key, "ds"]).withColumn("yhat", F.col("estimate") + F.col("spread") * F.col("short")))
    return [level.select(*key, "ds", "base", "yhat") for level, key in zip(done, keys, strict=True)]
