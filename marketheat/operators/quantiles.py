"""Exact quantiles of populations too large for one task.

A sketch brackets each wanted rank, values below the bracket are only
counted, and the few inside it are sorted to read off the exact value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000  # the sketch's rank error is at most 1 / ACCURACY of the values
MARGIN = 10 / ACCURACY  # half a bracket, as a share of the values
_SPARE_RANKS = 4  # a bracket reaches at least this many ranks to either side


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], by: list[str] | None = None) -> DataFrame:
    """Linearly interpolated quantiles of each column's non-null values: an array column per column.

    One row per group of ``by``, or a single row without it; arrays follow
    ``probs`` and hold NULL where a column has no value. Groups must be few
    (months, clusters, states), since their brackets are broadcast; each may
    hold any number of rows. ``df`` is read twice. A bracket holds about
    ``2 * MARGIN`` of a group's values, and equal values are combined before
    the shuffle.
    """
    by = list(by or [])
    pairs = F.array(*[F.struct(F.lit(i).alias("_c"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(cols)])
    values = df.select(*by, F.inline(pairs)).where(F.col("_v").isNotNull())

    ends = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-MARGIN, MARGIN)]
    sketch = values.groupBy(*by, "_c").agg(F.count("_v").alias("_n"), F.percentile_approx("_v", ends, ACCURACY).alias("_e"))
    narrow = F.col("_n") * MARGIN >= _SPARE_RANKS  # too few values to bracket are all sorted

    def bracket(i: int, p: float):
        low = F.when(narrow & F.lit(p > MARGIN), F.col("_e")[2 * i])
        high = F.when(narrow & F.lit(p < 1 - MARGIN), F.col("_e")[2 * i + 1])
        return F.struct(F.lit(i).alias("_p"), (F.lit(p) * (F.col("_n") - 1)).alias("_at"), low.alias("_low"), high.alias("_high"))

    brackets = sketch.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(by)], F.col("_c").alias("_bc"), F.inline(F.array(*[bracket(i, p) for i, p in enumerate(probs)])))
    same = F.col("_c") == F.col("_bc")
    for i, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    near = values.join(F.broadcast(brackets), same).where(F.col("_high").isNull() | (F.col("_v") <= F.col("_high")))
    inside = F.when(F.col("_low").isNull() | (F.col("_v") >= F.col("_low")), F.col("_v"))  # NULL: below the bracket
    counted = near.groupBy(*by, "_c", "_p", "_at", inside.alias("_v")).agg(F.count(F.lit(1)).alias("_k"))
    upto = F.sum("_k").over(Window.partitionBy(*by, "_c", "_p").orderBy(F.col("_v").asc_nulls_first()))
    ranked = counted.withColumn("_upto", upto)
    lower = F.min(F.when(F.col("_upto") > F.floor("_at"), F.col("_v")))
    upper = F.min(F.when(F.col("_upto") > F.ceil("_at"), F.col("_v")))
    share = F.first(F.col("_at") - F.floor("_at"))
    found = ranked.groupBy(*by, "_c", "_p").agg((lower * (1 - share) + upper * share).alias("_q"))

    def quantile(c: int, p: int):
        return F.max(F.when((F.col("_c") == c) & (F.col("_p") == p), F.col("_q")))

    arrays = [F.array(*[quantile(i, p) for p in range(len(probs))]).alias(c) for i, c in enumerate(cols)]
    return found.groupBy(*by).agg(*arrays)
