"""For each series the others that moved most like it, without comparing most pairs.

A series is summed up by its growth between pairs of quarters, and filed
under a word of a few symbols, each telling how such a growth ranks
among all. What two series' growths differ by is a lower bound of their distance.
A market is first compared with those of the words most like its own, which
tells how far its twins are at most, and then only with words that could hold
nearer ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketheat.operators.series import month_index
from marketheat.session import materialize, ship_package

SPAN = 3  # months whose mean counts as one level
BLOCK = 1024  # markets of a word that are compared at a time
FIRST = 5  # a market is first compared with so many times the twins that it needs
VISITORS = 4096  # markets that are compared with a block in one task
_AT_ONCE = 256
_BLUR = 1e-11  # variances nearer than this are computed again, month by month
FOUND = "market string, twin string, distance double, shared_months long"


def growths(levels: np.ndarray) -> np.ndarray:
    """Of each row of monthly levels, the growth from each quarter to the one half of the time later; NaN where a month is missing."""
    spans = levels.shape[1] // SPAN
    means = levels[:, : spans * SPAN].reshape(len(levels), spans, SPAN).mean(axis=2)
    apart = spans // 2
    return means[:, apart : 2 * apart] - means[:, :apart]


def nearest(a: np.ndarray, b: np.ndarray, names: np.ndarray, own: np.ndarray, n: int, min_overlap: float) -> tuple[np.ndarray, ...]:
    """Of each row of ``a`` the ``n`` nearest rows of ``b``: row of ``a``, row of ``b``, distance and shared months.

    Distances of all pairs come from a few matrix products; those that may be
    among the nearest are computed again month by month.
    """
    there_a, there_b = (~np.isnan(x) * 1.0 for x in (a, b))
    x, y = (np.nan_to_num(v - np.nanmean(v, axis=1, keepdims=True)) for v in (a, b))
    shared = there_a @ there_b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = (x @ there_b.T - there_a @ y.T) / shared
        variance = ((x * x) @ there_b.T + there_a @ (y * y).T - 2 * x @ y.T) / shared - mean**2
    enough = (shared > 0) & (shared >= min_overlap * there_a.sum(axis=1)[:, None] - 1e-9) & (own[:, None] != names)
    variance = np.where(enough, variance, np.inf)
    limit = np.partition(variance, n - 1, axis=1)[:, n - 1, None] if len(b) > n else np.inf
    i, j = np.nonzero(enough & (variance <= limit + _BLUR))
    distance = np.nanstd(a[i] - b[j], axis=1)
    order = np.lexsort((names[j], distance, i))
    i, j = i[order], j[order]
    top = np.arange(len(i)) - np.searchsorted(i, i) < n
    return i[top], j[top], distance[order][top], shared[i[top], j[top]]


def market_twins(prices: DataFrame, n: int = 10, min_months: int = 24, min_overlap: float = 0.8, market: str = "_zip", block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The ``n`` markets whose prices moved most like each market's own, and how many pairs were compared.

    ``prices`` has a price ``y`` above 0 for each market and month ``ds``, once.
    The distance is the standard deviation of the logarithm of the ratio of
    two markets' prices over the months that both have; the other market must
    have ``min_overlap`` of the market's months. Markets with fewer than
    ``min_months`` get no twins but can be twins. Ties go to the smaller name.
    No nearer market is missed. The second frame has one row: ``compared``
    and ``pairs``, all that there are.
    """
    spark = prices.sparkSession
    ship_package(spark)
    first, last = prices.agg(F.min("ds"), F.max("ds")).first()
    width = 1 + ((last.year - first.year) * 12 + last.month - first.month if first else 0)
    markets = _filed(prices, market, first, width, block)
    boxes = _boxes(markets, width)
    asking = markets.where(F.col("months") >= min_months)

    def compare(asked: pa.Table, there: pa.Table) -> pa.Table:
        a, b = (np.array(t["levels"].to_pylist(), float).reshape(len(t), width) for t in (asked, there))
        own, names = (np.array(t["market"].to_pylist(), object) for t in (asked, there))
        parts = []
        for at in range(0, len(a) if len(b) else 0, _AT_ONCE):
            i, j, distance, shared = nearest(a[at : at + _AT_ONCE], b, names, own[at : at + _AT_ONCE], n, min_overlap)
            parts.append(pa.table([pa.array(own[at + i], pa.string()), pa.array(names[j], pa.string()), distance, shared.astype(int)], ["market", "twin", "distance", "shared_months"]))
        return pa.concat_tables(parts) if parts else pa.table([pa.array([], t) for t in (pa.string(), pa.string(), pa.float64(), pa.int64())], ["market", "twin", "distance", "shared_months"])

    rank = F.row_number().over(Window.partitionBy("market").orderBy("distance", "twin"))
    visitors = max(1, -(-asking.count() // VISITORS))

    def visit(asked: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64("market"), F.lit(visitors).cast("long")).alias("part")
        q = asked.select("market", "levels", "block", part).groupBy("block", "part")
        r = markets.select("market", "levels", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(visitors - 1).cast("long"))).alias("part"))
        return materialize(q.cogroup(r.groupBy("block", "part")).applyInArrow(compare, FOUND))

    def to_visit(asked: DataFrame, first: bool) -> DataFrame:
        blocks = _blocks_within(boxes, first, FIRST * n)("growth", "months", "reach")
        return materialize(asked.select("market", "levels", F.explode(blocks).alias("block")))

    near = to_visit(asking.withColumn("reach", F.lit(None).cast("double")), True)
    best = materialize(visit(near).withColumn("rank", rank).where(F.col("rank") <= n))
    reach = best.where(F.col("rank") == n).select("market", F.col("distance").alias("reach"))
    elsewhere = to_visit(asking.join(reach, "market", "left"), False)
    sizes = markets.groupBy("block").agg(F.count(F.lit(1)).alias("size"))
    visits = near.select("block").union(elsewhere.select("block")).groupBy("block").agg(F.count(F.lit(1)).alias("visits"))
    total = markets.count()
    compared = visits.join(sizes, "block").agg(F.coalesce(F.sum(F.col("visits") * F.col("size")), F.lit(0)).alias("compared"))
    found = best.drop("rank").union(visit(elsewhere)).withColumn("rank", rank).where(F.col("rank") <= n)
    result = found.select(F.col("market").alias(market), "rank", F.col("twin").alias(f"twin{market}"), "distance", "shared_months")
    return result, compared.withColumn("pairs", F.lit(asking.count() * total))


def _filed(prices: DataFrame, market: str, first, width: int, block: int) -> DataFrame:
    """A row for each market: its monthly levels (logarithms, NaN if missing), growths, number of months, and block of its word."""

    def dense(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for at, y in batches:
            levels = np.full((len(at), width), np.nan)
            levels[np.repeat(np.arange(len(at)), np.diff(at.offsets.to_numpy())), at.flatten().to_numpy()] = y.flatten().to_numpy()
            grown = pa.array([[None if math.isnan(g) else g for g in row] for row in growths(levels).tolist()], pa.list_(pa.float64()))
            yield pa.StructArray.from_arrays([pa.array(levels.tolist(), pa.list_(pa.float64())), grown], ["levels", "growth"])

    points = prices.select(F.col(market).alias("market"), F.struct(month_index(F.col("ds"), F.lit(first)).alias("at"), F.ln("y").alias("y")).alias("p"))
    series = points.groupBy("market").agg(F.collect_list("p").alias("p"))
    profile = F.arrow_udf(dense, "levels array<double>, growth array<double>")(F.col("p.at"), F.col("p.y"))
    series = materialize(series.select("market", F.size("p").alias("months"), profile.alias("s")).select("market", "months", "s.*"))
    symbols = min(width // SPAN // 2, max(0, math.ceil(math.log(max(1, series.count()) / block, 4))))
    quarters = series.select([F.percentile_approx(F.col("growth")[i], [0.25, 0.5, 0.75]).alias(str(i)) for i in range(symbols)] or [F.lit(None)]).first()

    def symbol(i: int) -> Column:
        growth, limits = F.col("growth")[i], quarters[i] or []
        return F.when(growth.isNull(), F.lit("-")).otherwise(sum([(growth > limit).cast("int") for limit in limits], F.lit(0)).cast("string"))

    gaps = F.length(F.bin(_gaps()))  # markets that lack about as many growths go together
    worded = series.withColumn("word", F.concat(gaps.cast("string"), F.lit(":"), *map(symbol, range(symbols))))
    parts = worded.groupBy("word").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    named = worded.join(parts, "word").withColumn("block", F.concat_ws("/", "word", F.pmod(F.xxhash64("market"), F.col("parts")).cast("string")))
    return materialize(named.drop("word", "parts"))


def _boxes(markets: DataFrame, width: int) -> dict[str, tuple]:
    """For each block its size, the most growths that one of its markets lacks, and the least and greatest value of each growth.

    There is a block for every few hundred markets, so this is a small part of the table.
    """
    n = width // SPAN // 2
    ends = [f(F.col("growth")[i]) for f in (F.min, F.max) for i in range(n)]
    rows = markets.groupBy("block").agg(F.count(F.lit(1)), F.max(_gaps()), *ends).collect()
    return {r[0]: (r[1], r[2], *np.array([np.nan if x is None else x for x in r[3:]], float).reshape(2, n)) for r in rows}


def _gaps() -> Column:
    """How many growths a market lacks, because a month is missing."""
    return F.size(F.filter("growth", lambda g: g.isNull()))


def _blocks_within(boxes: dict[str, tuple], first: bool, enough: int):
    """A function of a market's growths, months and reach: the likeliest blocks, with ``enough`` markets, or the others that may hold a market within reach."""
    names = list(boxes)
    size, lacking, low, high = (np.array([box[i] for box in boxes.values()]) for i in range(4))

    def within(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for growth, months, reach in batches:
            out = []
            for g, m, r in zip(growth.to_pylist(), months.to_pylist(), reach.to_pylist(), strict=True):
                g = np.array([np.nan if x is None else x for x in g], float)
                apart = np.sort(np.nan_to_num(np.maximum(np.maximum(low - g, g - high), 0), nan=0.0) ** 2, axis=1)
                likely = np.argsort(apart.sum(axis=1), kind="stable")
                apart[np.arange(len(g)) >= len(g) - lacking[:, None]] = 0  # a market there may lack just the growths that differ most
                least = np.sqrt(SPAN / 2 * apart.sum(axis=1) / m)
                near = np.inf if r is None else r * (1 + 1e-9) + 1e-9
                begun = 1 + np.searchsorted(size[likely].cumsum(), enough)
                out.append([names[i] for i in (likely[:begun] if first else likely[begun:][least[likely[begun:]] <= near])])
            yield pa.array(out, pa.list_(pa.string()))

    return F.arrow_udf(within, "array<string>")
