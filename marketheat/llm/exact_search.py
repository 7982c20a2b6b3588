"""Exact top-k search by inner product with a three-phase uniform threshold.

The components are split into a few lists, and a row's score is the sum of
its partial scores in the lists.

1. Each block of rows gathers the ``k`` best entries of every list and the
   true scores of those rows. The ``k``-th best of these over all blocks is
   a cutoff that the query's true ``k``-th best score can't be below.
2. The cutoff goes back to all blocks. A row that reaches it has at least
   ``cutoff / lists`` in one of the lists, so collecting the entries above
   that uniform threshold misses none.
3. The remaining partial scores of the collected rows are added, and rows
   that stay below the cutoff are dropped. The rest is ranked.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat.llm.vectors import AT_ONCE, as_matrices, best, search_blocks
from marketheat.session import ship_package

LISTS = 2
BLOCK = 8192  # rows compared in one task at a time


def top_k(queries: DataFrame, rows: DataFrame, k: int, lists: int = LISTS) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, ties to the smaller ``vec_id``.

    Both frames have ``vec_id`` (not null) and ``vector``, whole numbers. A
    query isn't compared with the row of its own id. Rows that repeat a
    ``vec_id`` count as one, the one with the first of their vectors. Scores
    are exact up to 2**53. Returns query_id, rank from 1, vec_id and score.
    """
    ship_package(rows.sparkSession)

    def partial_scores(q: pa.Table, r: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Ids of the queries and rows, and a matrix of partial scores for each list."""
        ids, own = r["vec_id"].to_numpy(), q["vec_id"].to_numpy()
        a, b = as_matrices(q["vector"], r["vector"])
        parts = [a[:, s] @ b[:, s].T for s in np.array_split(np.arange(a.shape[1]), lists)]
        order = np.argsort(ids)
        at = order[np.minimum(np.searchsorted(ids, own, sorter=order), len(ids) - 1)]
        same = np.flatnonzero(ids[at] == own)
        for p in parts:
            p[same, at[same]] = -np.inf
        return own, ids, parts

    def by_slices(search: Callable[[pa.Table, pa.Table], pa.Table], empty: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """Search for a few queries at a time, so that few scores are in memory."""

        def run(q: pa.Table, r: pa.Table) -> pa.Table:
            q, r = first_of_id(q), first_of_id(r)
            found = [search(q.slice(i, AT_ONCE), r) for i in range(0, len(q), AT_ONCE)] if len(r) else []
            return pa.concat_tables([empty.empty_table(), *found])

        return run

    def gather(q: pa.Table, r: pa.Table) -> pa.Table:
        own, ids, parts = partial_scores(q, r)
        n = min(k, len(ids))
        seen = np.sort(np.concatenate([np.argpartition(-p, n - 1, axis=1)[:, :n] for p in parts], axis=1), axis=1)
        scores = sum(np.take_along_axis(p, seen, axis=1) for p in parts)
        scores[:, 1:][seen[:, 1:] == seen[:, :-1]] = -np.inf  # a row that is high in several lists counts once
        scores = -np.sort(-scores, axis=1)[:, :k]
        i, j = np.nonzero(np.isfinite(scores))
        return pa.table({"query_id": own[i], "score": scores[i, j]})

    def collect(q: pa.Table, r: pa.Table) -> pa.Table:
        own, ids, parts = partial_scores(q, r)
        cutoff = q["cutoff"].to_numpy()
        i, j = np.nonzero(np.logical_or.reduce([p >= cutoff[:, None] / lists for p in parts]))
        scores = sum(p[i, j] for p in parts)
        keep = np.isfinite(scores) & (scores >= cutoff[i])
        i, j, scores = i[keep], j[keep], scores[keep]
        top = best(i, ids[j], scores, k)
        return pa.table({"query_id": own[i[top]], "vec_id": ids[j[top]], "score": scores[top].astype(np.int64)})

    local = pa.schema([("query_id", pa.int64()), ("score", pa.float64())])
    whole = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    ranked = Window.partitionBy("query_id")
    gathered = search_blocks(queries, rows, by_slices(gather, local), "query_id long, score double", BLOCK)
    cutoffs = gathered.withColumn("place", F.row_number().over(ranked.orderBy(F.desc("score")))).where(F.col("place") <= k)
    cutoffs = cutoffs.where(F.col("place") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    with_cutoff = queries.join(cutoffs, "vec_id", "left").fillna(float("-inf"), ["cutoff"])
    collected = search_blocks(with_cutoff, rows, by_slices(collect, whole), "query_id long, vec_id long, score long", BLOCK)
    rank = F.row_number().over(ranked.orderBy(F.desc("score"), "vec_id"))
    return collected.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def first_of_id(t: pa.Table) -> pa.Table:
    """One row of each ``vec_id``: the one whose vector comes first."""
    ids = t["vec_id"].to_numpy()
    if len(np.unique(ids)) == len(ids):
        return t
    vectors = t["vector"].to_pylist()
    order = sorted(range(len(ids)), key=lambda i: (ids[i], vectors[i]))
    return t.take([i for n, i in enumerate(order) if n == 0 or ids[order[n - 1]] != ids[i]])
