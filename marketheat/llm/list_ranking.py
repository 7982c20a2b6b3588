"""Ranks the elements of a linked list that no machine could walk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.session import materialize

WALKED = 1 << 16  # a list this short is walked on the driver


def list_ranks(links: DataFrame, walked: int = WALKED) -> DataFrame:
    """Each element's distance from the head: ``id`` and ``rank`` from 0.

    ``links`` has ``id`` and ``next``, both long, the last element's ``next``
    being null; it must form one list. Each round tosses a coin for every
    element and takes out those that show tails behind heads, a quarter of
    all, whose predecessors step over them. Once the rest is short it is
    walked, and the rounds are undone in reverse: an element stands its old
    distance behind its predecessor. So all rounds together shuffle a few
    times the list, not once the list for each round.
    """
    level, taken_out = materialize(links.select("id", "next", F.lit(1).cast("long").alias("steps"))), []
    while level.count() > walked:
        tails = F.pmod(F.xxhash64("id", F.lit(len(taken_out))), F.lit(2)) == 1
        first = level.where(~tails)
        second = level.where(tails).select(F.col("id").alias("id_2"), F.col("next").alias("next_2"), F.col("steps").alias("steps_2"))
        both = F.col("id").isNotNull() & F.col("id_2").isNotNull()
        joined = first.join(second, F.col("next") == F.col("id_2"), "full").select(
            F.coalesce("id", "id_2").alias("id"),
            F.when(F.col("id_2").isNotNull(), F.col("next_2")).otherwise(F.col("next")).alias("next"),
            (F.coalesce("steps", F.lit(0)) + F.coalesce("steps_2", F.lit(0))).alias("steps"),
            F.when(both, F.struct(F.col("id_2").alias("id"), F.col("id").alias("behind"), F.col("steps").alias("by"))).alias("out"),
        )
        stored = materialize(joined)
        level = stored.select("id", "next", "steps")
        taken_out.append(stored.where("out IS NOT NULL").select("out.*"))
    ranks = materialize(links.sparkSession.createDataFrame(walk(level), "id long, rank long"))
    for out in reversed(taken_out):
        ahead = ranks.select(F.col("id").alias("behind"), "rank")
        ranks = materialize(ranks.union(out.join(ahead, "behind").select("id", F.col("rank") + F.col("by"))))
    return ranks


def walk(level: DataFrame) -> list[tuple[int, int]]:
    """The ranks of a short list."""
    after = {r["id"]: (r["next"], r["steps"]) for r in level.collect()}
    at = next(iter(after.keys() - {following for following, _ in after.values()}), None)
    ranks, rank = [], 0
    while at is not None:
        ranks.append((at, rank))
        at, steps = after[at]
        rank += steps
    return ranks
