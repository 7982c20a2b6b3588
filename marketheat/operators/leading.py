"""Which series move before others: lagged correlations with a bound on false discoveries."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat.session import materialize, ship_package

_CONSTANT = 1e-12  # a spread below this share of the values is rounding


def quarter_changes(values: DataFrame, key: str, change) -> DataFrame:
    """``key, quarter, change, level``: ``change(previous, value)`` where the quarter before has a value too.

    ``values`` has one row ``key, quarter, value`` for each key and whole
    quarter number; null results are left out.
    """
    w = Window.partitionBy(key).orderBy("quarter")
    follows = F.lag("quarter").over(w) == F.col("quarter") - 1
    moved = values.select(key, "quarter", F.when(follows, change(F.lag("value").over(w), F.col("value"))).alias("change"), F.abs("value").alias("level"))
    return moved.where(F.col("change").isNotNull())


def lagged_correlations(followers: DataFrame, leaders: DataFrame, max_lag: int = 8, min_pairs: int = 20) -> DataFrame:
    """``state, series_id, lag, pairs, correlation`` of each state's changes with a series' changes ``lag`` quarters earlier.

    Left out: tests with fewer than ``min_pairs`` pairs, or where a side doesn't vary.
    """
    earlier = leaders.select("series_id", F.col("change").alias("x"), "level", "quarter", F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag"))
    moved = earlier.withColumn("quarter", F.col("quarter") + F.col("lag"))
    pairs = followers.select("state", "quarter", F.col("change").alias("y")).join(moved, "quarter")
    found = pairs.groupBy("state", "series_id", "lag").agg(
        F.count(F.lit(1)).alias("pairs"), F.covar_pop("x", "y").alias("both"), F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"), F.max("level").alias("level")
    )
    varies = (F.col("sx") > _CONSTANT * F.col("level")) & (F.col("sy") > _CONSTANT)
    correlation = F.try_divide("both", F.col("sx") * F.col("sy"))
    return found.where((F.col("pairs") >= min_pairs) & varies).select("state", "series_id", "lag", "pairs", correlation.alias("correlation"))


def two_sided(z: pd.Series) -> pd.Series:
    """The chance that a standard normal value lies further from 0 than ``z``."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2)))


def with_discoveries(tests: DataFrame, rate: float = 0.05) -> DataFrame:
    """``tests`` with ``leads``: whether a test stands when at most the share ``rate`` of such findings may be false.

    The Benjamini-Hochberg threshold is the greatest that as many p-values
    reach as it allows. It is found by counting, from above: with ``n`` tests
    below the last threshold, the next is ``rate * n / all``. So tests are
    never ranked in one task.
    """
    ship_package(tests.sparkSession)
    chance = F.pandas_udf(two_sided, "double")
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("correlation")))
    z = F.atanh(r) * F.sqrt(F.col("pairs") - 3)
    known = materialize(tests.withColumn("p", F.when(F.abs(r) >= 1, 0.0).otherwise(chance(F.when(F.abs(r) < 1, z).otherwise(0.0)))))
    n = total = known.count()
    while n and (found := known.where(F.col("p") <= rate * n / total).count()) < n:
        n = found
    return known.withColumn("leads", F.col("p") <= rate * n / total if n else F.lit(False)).drop("p")
