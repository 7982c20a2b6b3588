"""Deals records to weighted shards by rendezvous hashing, in DataFrame functions only.

Every shard draws a waiting time for a record from a hash of the record's key
and the shard's number, the shorter the heavier the shard, and the shortest
wait wins. A draw doesn't depend on the other shards. So a shard that joins
takes records only into itself, one that leaves gives up only its own, and a
changed weight moves records only to or from that shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.llm.common import free_name
from marketheat.llm.numbering import numbered


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that takes a record with this key; shard ``i`` gets a share of about ``weights[i]``.

    Keys count as text, so a number and its decimal text go to the same
    shard. All null keys go to one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("there must be a shard, and every weight must be above 0")
    digest = F.xxhash64(key.cast("string"))
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def wait(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(digest, shard["shard"]), 11) + 1) * F.lit(2.0**-53)
        return F.struct((-F.ln(uniform) / shard["weight"]).alias("wait"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, wait))["shard"]


def shard_records(df: DataFrame, key: str, weights: Sequence[float], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``df`` with each record's shard and its place in that shard, from 0 without gaps.

    The shard depends on the key and the weights alone. Slots follow the
    order in which the rows are read. Repeated rows share a shard and have
    slots of their own, and a frequent key is numbered by many tasks. ``df``
    may not have columns called ``shard`` or ``slot``; other names can be
    given. An empty table gives an empty one.
    """
    if {free_name(df, shard), free_name(df, slot)} != {shard, slot}:
        raise ValueError(f"the table already has a column {shard} or {slot}; give other names")
    return numbered(df.withColumn(shard, shard_of(F.col(key), weights)), [shard], slot)
