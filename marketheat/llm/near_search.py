"""Approximate nearest neighbours with cross-polytope hashing.

Each hash table rotates the vectors pseudo-randomly (random signs, then a
fast Hadamard transform, three times) and files a vector under the signed
axis that it is nearest to. A query looks into the buckets of its several
nearest axes in every table, and the vectors found there are ranked by
their true inner product with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat.llm.exact_search import first_of_id
from marketheat.llm.vectors import AT_ONCE, as_matrices, best, search_blocks
from marketheat.session import materialize, ship_package

TABLES = 8
PROBES = 16
BLOCK = 65536  # rows of a table searched in one task at a time
_EVERYONE = -1  # the table whose only bucket holds all rows
_EQUAL = 1e-9  # products nearer than this are compared again, summed in one fixed order


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """The vectors after the table's pseudo-rotation, up to a common factor."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors
    rng = np.random.default_rng(table)
    for _ in range(3):
        out *= rng.choice([-1.0, 1.0], width)
        h = 1
        while h < width:
            pairs = out.reshape(len(out), -1, 2, h)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), width)
            h *= 2
        out /= np.sqrt(width)
    return out


def nearest_axes(vectors: np.ndarray, table: int, n: int) -> np.ndarray:
    """Numbers of the ``n`` signed axes nearest to each vector, the nearest first."""
    if table == _EVERYONE:
        return np.zeros((len(vectors), 1), int)
    r = rotated(vectors, table)
    return np.argsort(-np.concatenate([r, -r], axis=1), axis=1, kind="stable")[:, :n]


def nearest(queries: DataFrame, rows: DataFrame, k: int, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest rows found for each query, by inner product, ties to the smaller ``vec_id``.

    Both frames have ``vec_id`` (not null) and ``vector`` (not null, not
    zero). Only directions decide what is found, so the vectors should be of
    about equal length. A query that finds fewer than ``k`` rows in its
    buckets is compared with all rows. A query isn't compared with the row of its own id;
    rows that repeat a ``vec_id`` count as one. Returns query_id, rank from
    1, vec_id and score.
    """
    ship_package(rows.sparkSession)

    def look_up(q: pa.Table, r: pa.Table) -> pa.Table:
        """The best rows of one table's buckets that the queries look into."""
        q, r = first_of_id(q), first_of_id(r)
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        own, ids = q["vec_id"].to_numpy(), r["vec_id"].to_numpy()
        if len(q) and len(r):
            table = r["table"][0].as_py()
            a, b = as_matrices(q["vector"], r["vector"])
            looked = nearest_axes(a, table, probes)
            filed = nearest_axes(b, table, 1)[:, 0]
            by_bucket = np.argsort(filed, kind="stable")
            for axis in np.unique(filed):
                start, end = np.searchsorted(filed[by_bucket], [axis, axis + 1])
                members = by_bucket[start:end]
                everyone = np.flatnonzero((looked == axis).any(1))
                for asking in (everyone[n : n + AT_ONCE] for n in range(0, len(everyone), AT_ONCE)):
                    near = a[asking] @ b[members].T
                    near[own[asking][:, None] == ids[members]] = -np.inf
                    least = np.partition(near, -k, axis=1)[:, -k, None] if len(members) > k else -np.finfo(float).max
                    i, j = np.nonzero((near >= least - _EQUAL) & (near > -np.inf))
                    i, j = asking[i], members[j]
                    scores = np.einsum("ij,ij->i", a[i], b[j])
                    top = best(i, ids[j], scores, k)
                    found.append((i[top], j[top], scores[top]))
        i, j, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        top = best(i, ids[j], scores, k)
        return pa.table({"query_id": own[i[top]], "vec_id": ids[j[top]], "score": scores[top]})

    def in_tables(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("table"))

    schema = "query_id long, vec_id long, score double"
    found = search_blocks(in_tables(queries), in_tables(rows), look_up, schema, BLOCK, tables)
    once = materialize(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    enough = once.groupBy(F.col("query_id").alias("vec_id")).agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= k)
    short = materialize(queries.join(enough, "vec_id", "left_anti").select("vec_id", "vector"))
    if not short.isEmpty():
        asked, all_rows = (df.select("vec_id", "vector", F.lit(_EVERYONE).alias("table")) for df in (short, rows))
        once = once.union(search_blocks(asked, all_rows, look_up, schema, BLOCK)).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
