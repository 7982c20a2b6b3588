"""Which beginnings conversations share, and what sharing them saves.

Every distinct beginning of a conversation is a node of a tree. An Euler tour
enters and leaves each node once, so a subtree is a stretch of the tour.
Ranking the tour's arcs as a linked list gives their positions, and prefix
sums at a node's two arcs give the totals of its subtree, however deep or
wide the tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.llm.list_ranking import WALKED, list_ranks
from marketheat.llm.numbering import BLOCK_BITS, in_order, with_next, with_running
from marketheat.session import materialize

NODE = ["conv_id", "depth"]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, walked: int = WALKED) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings of conversations, and where each conversation ends in it.

    ``turns`` has conv_id, turn, role and text; a conversation's turns are
    ordered by ``turn``, null first, equal ones in an order that their content
    decides. Null roles and texts count as empty, repeated rows as turns of
    their own. Rows without a conv_id are left out. ``conversations`` may name
    further ones in its conv_id, which have no turns. Other columns are ignored.

    The first table has a row for each node, the root at depth 0 included:
    conv_id (the smallest conversation that begins so; with ``depth`` it names
    the node), depth, parent_conv_id (null at the root), n_convs, n_children,
    n_leaves (nodes without children in the subtree) and saved_tokens (over
    the subtree, how many characters needn't be read again if conversations
    share their beginnings). The second has ``conversation`` and the conv_id
    and depth of its last node. Both are empty if there are no conversations.
    """
    members = _members(turns)
    ids = members.select("conversation").union(conversations.select("conv_id").where("conv_id IS NOT NULL") if conversations is not None else members.select("conversation").limit(0))
    ids = materialize(ids.distinct())
    everyone = ids.agg(F.min("conversation").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    found = members.groupBy("depth", "prefix").agg(F.min("conversation").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("length"), F.min("parent").alias("parent"))
    root = everyone.select(F.lit(0).cast("long").alias("depth"), _number(0).alias("prefix"), "conv_id", "n_convs", F.lit(0).alias("length"), F.lit(None).cast("decimal(38,0)").alias("parent"))
    nodes = materialize(found.unionByName(root))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    saved = ((F.col("n_convs") - 1) * F.col("length")).alias("saved")
    tree = nodes.join(above, ["depth", "parent"], "left").select(*NODE, "parent_conv_id", "n_convs", saved)
    last = members.groupBy("conversation").agg(F.max(F.struct("depth", "prefix")).alias("last"))
    last = ids.join(last, "conversation", "left").select("conversation", F.coalesce("last.depth", F.lit(0)).alias("depth"), F.coalesce("last.prefix", _number(0)).alias("prefix"))
    ends = last.join(nodes.select("depth", "prefix", "conv_id"), ["depth", "prefix"]).select("conversation", *NODE)
    return subtree_totals(tree, walked), ends


def _number(digits: str | int | Column) -> Column:
    return (digits if isinstance(digits, Column) else F.lit(digits)).cast("decimal(38,0)")


def _digest(*parts: Column) -> Column:
    """96 bits of a hash, as a number of which billions can be added up."""
    digits = F.sha2(F.concat_ws(":", *parts), 256)
    return _number(F.conv(F.substring(digits, 1, 12), 16, 10)) * (1 << 48) + _number(F.conv(F.substring(digits, 13, 12), 16, 10))


def _members(turns: DataFrame) -> DataFrame:
    """A row for each turn: its conversation, depth from 1, and hashes of the beginnings that end with it and before it.

    The hash of a beginning is the sum of hashes of its turns and their
    depths, so even one endless conversation is hashed by many tasks. Texts
    are hashed where they are read and not shuffled.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    slim = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").alias("conversation"), "turn", content.alias("content"), F.length(text).alias("length"), F.monotonically_increasing_id().alias("row"))
    rows = in_order(materialize(slim), ["conversation", "turn", "content", "row"], "place").drop("row", "turn")
    block = F.shiftright("place", BLOCK_BITS)
    placed = with_running(rows, ["conversation"], block, ["place"], {"depth": F.lit(1).cast("long")})
    hashed = materialize(placed.withColumn("own", _digest(F.col("depth").cast("string"), F.col("content"))).drop("content"))
    summed = with_running(hashed, ["conversation"], block, ["place"], {"prefix": F.col("own")})
    return materialize(summed.select("conversation", "depth", "length", _number(F.col("prefix")).alias("prefix"), _number(F.col("prefix") - F.col("own")).alias("parent")))


def subtree_totals(tree: DataFrame, walked: int = WALKED) -> DataFrame:
    """Adds each node's number of children, and its subtree's leaves and savings.

    ``tree`` has conv_id and depth, which name a node, parent_conv_id, n_convs
    and ``saved``, the node's own savings. Arcs are numbered by their node's
    place: twice the place enters it, one more leaves it.
    """
    nodes = in_order(tree, ["depth", "parent_conv_id", "conv_id"], "place")
    children = nodes.where("depth > 0").groupBy("parent_conv_id", "depth").agg(F.count(F.lit(1)).alias("n_children"), F.min("place").alias("first"), F.max("place").alias("last"))
    children = children.select(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), "n_children", "first", "last")
    nodes = materialize(with_next(nodes, "place", ["depth", "parent_conv_id", "place"], "following").join(children, NODE, "left"))

    def arc(start: Column, end: Column) -> Column:
        return F.struct(start.alias("id"), end.cast("long").alias("next"))

    enter, leave = F.col("place") * 2, F.col("place") * 2 + 1
    inner = F.col("first").isNotNull()
    sibling = (F.col("following.depth") == F.col("depth")) & (F.col("following.parent_conv_id") == F.col("parent_conv_id"))
    arcs = F.array(
        arc(enter, F.when(inner, F.col("first") * 2).otherwise(leave)),
        F.when(inner, arc(F.col("last") * 2 + 1, leave)),
        F.when(sibling, arc(leave, F.col("following.place") * 2)),
        F.when(F.col("depth") == 0, arc(leave, F.lit(None))),
    )
    ranks = list_ranks(nodes.select(F.inline(F.array_compact(arcs))), walked)
    own = nodes.select("place", F.when(inner, 0).otherwise(1).alias("leaf"), "saved")
    entered = F.col("id") % 2 == 0
    tour = ranks.withColumn("place", F.shiftright("id", 1)).join(own, "place")
    tour = materialize(tour.select("place", "rank", entered.alias("entered"), *[F.when(entered, F.col(c)).otherwise(0).cast("long").alias(c) for c in ("leaf", "saved")]))
    summed = with_running(tour, [], F.shiftright("rank", BLOCK_BITS), ["rank"], {"leaves_so_far": F.col("leaf"), "saved_so_far": F.col("saved")})

    def within(so_far: str, value: str) -> Column:
        """The sum up to the arc that leaves the node, less the sum before the arc that enters it."""
        return F.sum(F.when(F.col("entered"), F.col(value) - F.col(so_far)).otherwise(F.col(so_far)))

    totals = summed.groupBy("place").agg(within("leaves_so_far", "leaf").alias("n_leaves"), within("saved_so_far", "saved").alias("saved_tokens"))
    return nodes.join(totals, "place").select(*NODE, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens")


def digest_of_ends(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """``nodes`` with ends_sha256: the SHA-256 of the sorted, comma-joined ids of the conversations that end there.

    Ids are sorted by Spark and hashed as they stream by, so however many copies a conversation has, a task holds one batch of ids.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            conv, depth, ids = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero(np.r_[True, (conv[1:] != conv[:-1]) | (depth[1:] != depth[:-1])][: len(conv)])
            done = []
            for start, end in zip(starts, [*starts[1:], len(conv)], strict=True):
                text = ",".join(map(str, ids[start:end].tolist())).encode()
                if (conv[start], depth[start]) == node:
                    digest.update(b"," + text)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv[start], depth[start]), hashlib.sha256(text)
            yield as_batch(done)
        if node:
            yield as_batch([(*node, digest.hexdigest())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["conv_id", "depth", "ends_sha256"])

    ordered = ends.select(*NODE, "conversation").repartition(*NODE).sortWithinPartitions(*NODE, "conversation")
    digests = ordered.mapInArrow(hashed, "conv_id long, depth long, ends_sha256 string")
    return nodes.join(digests, NODE, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
