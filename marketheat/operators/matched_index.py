"""A price index of matched markets: month effects with every market's own level taken out.

The logarithm of a price is a market effect plus a month effect, fitted by
least squares. Taking out the market effects leaves one equation for each
month of a group, which conjugate gradients solve for all groups at once: a
step reads every market's months once and adds up a few numbers per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketheat.session import materialize

_SOLVED = 1e-13  # what a month's equation may still be off, in logarithms of prices
_STEPS_PER_MONTH = 10


def matched_index(prices: DataFrame, group: str, market: str, month: str = "ds", price: str = "y") -> DataFrame:
    """``group, month, markets, base month, price_index`` for each group and month with a price.

    ``prices`` has at most one row for each market and month, all columns not
    null and prices above 0; a market belongs to one group. Months are linked
    if a market has prices in both, directly or through others. Each set of
    linked months starts at 100, in its base month. A market with a single
    price counts as present but can't tell anything about the months.
    """
    at = (F.dense_rank().over(Window.partitionBy("group").orderBy("month")) - 1).alias("at")
    months = prices.select(F.col(group).alias("group"), F.col(month).alias("month")).groupBy("group", "month").agg(F.count(F.lit(1)).alias("markets"))
    months = materialize(months.select("group", "month", "markets", at))
    points = prices.select(F.col(group).alias("group"), F.col(market).alias("market"), F.col(month).alias("month"), F.ln(price).alias("y")).join(months, ["group", "month"])
    series = points.groupBy("group", "market").agg(F.collect_list(F.struct("at", "y")).alias("points"))
    series = materialize(series.select("group", F.col("points.at").alias("at"), F.col("points.y").alias("y")))
    effects = _month_effects(series, months)
    bases = _base_months(series, months)
    start = effects.join(months, ["group", "at"]).select("group", F.col("at").alias("base"), F.col("effect").alias("start"), F.col("month").alias("base_month"))
    index = F.lit(100.0) * F.exp(F.col("effect") - F.col("start"))
    found = months.join(effects, ["group", "at"]).join(bases, ["group", "at"]).join(start, ["group", "base"])
    return found.select(F.col("group").alias(group), F.col("month").alias(month), "markets", F.col("base_month").alias(f"base_{month}"), index.alias("price_index"))


def _from_mean(values: Column) -> Column:
    """An array of numbers less their mean."""
    mean = F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.size(values)
    return F.transform(values, lambda v: v - mean)


def _by_month(series: DataFrame, values: Column, total, name: str) -> DataFrame:
    """Combine the markets' ``values``, one for each of their months, to one number per group and month."""
    return series.select("group", F.explode(F.arrays_zip("at", values.alias("value"))).alias("p")).groupBy("group", F.col("p.at").alias("at")).agg(total("p.value").alias(name))


def _looked_up(series: DataFrame, months: DataFrame, column: str) -> DataFrame:
    """``series`` with ``found``: the number that ``months`` has for each of a market's months."""
    per_group = months.groupBy("group").agg(F.array_sort(F.collect_list(F.struct("at", column))).getField(column).alias("all"))
    return series.join(per_group, "group").withColumn("found", F.transform("at", lambda i: F.get("all", i))).drop("all")


def _month_effects(series: DataFrame, months: DataFrame) -> DataFrame:
    """``group, at, effect``: the least-squares month effects, by conjugate gradients scaled by the markets per month."""
    every = Window.partitionBy("group")

    def squared(r: str) -> Column:
        return F.sum(F.col(r) * F.col(r) / F.col("markets")).over(every)

    right = _by_month(series, _from_mean(F.col("y")), F.sum, "r").join(months, ["group", "at"])
    state = right.select("group", "at", "markets", "r", F.lit(0.0).alias("effect"), (F.col("r") / F.col("markets")).alias("p"), squared("r").alias("now"))
    state = materialize(state)
    limit = _STEPS_PER_MONTH * (1 + (state.agg(F.max("at")).first()[0] or 0))
    while not state.where(F.abs("r") > F.col("markets") * _SOLVED).isEmpty():
        if not limit:
            raise ArithmeticError("the month effects don't converge")
        limit -= 1
        moved = _looked_up(series, state, "p")
        applied = state.join(_by_month(moved, _from_mean(F.col("found")), F.sum, "q"), ["group", "at"])
        solved = F.max(F.abs("r") / F.col("markets")).over(every) <= _SOLVED  # what is left is rounding, which must not be followed
        length = F.when(solved, 0.0).otherwise(F.col("now") / F.sum(F.col("p") * F.col("q")).over(every))
        stepped = applied.withColumn("length", length).withColumn("effect", F.col("effect") + F.col("length") * F.col("p"))
        stepped = stepped.withColumn("r", F.col("r") - F.col("length") * F.col("q")).withColumn("next", squared("r"))
        turn = F.coalesce(F.try_divide("next", "now"), F.lit(0.0))
        direction = F.col("r") / F.col("markets") + turn * F.col("p")
        state = materialize(stepped.select("group", "at", "markets", "r", "effect", direction.alias("p"), F.col("next").alias("now")))
    return state.select("group", "at", "effect")


def _base_months(series: DataFrame, months: DataFrame) -> DataFrame:
    """``group, at, base``: the earliest month linked to each month."""
    state, before = materialize(months.select("group", "at", F.col("at").alias("base"))), None
    while (now := state.agg(F.sum("base")).first()[0]) != before:
        before = now
        least = _looked_up(series, state, "base").withColumn("found", F.array_repeat(F.array_min("found"), F.size("at")))
        state = materialize(_by_month(least, F.col("found"), F.min, "base"))
    return state
