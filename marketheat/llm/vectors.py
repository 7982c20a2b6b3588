"""Vector columns, and searches that compare every query with every row in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 4096  # queries in a block
AT_ONCE = 256  # queries whose scores against a block are held at a time


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def as_matrix(vectors: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """A list column as a matrix of doubles; shorter vectors are filled up with zeros."""
    a = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(a.offsets.to_numpy())
    flat = a.flatten().to_numpy(zero_copy_only=False).astype(float)
    width = max(width, lengths.max(initial=0))
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def as_matrices(a: pa.ChunkedArray, b: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Two list columns as matrices of the same width."""
    x = as_matrix(a)
    y = as_matrix(b, x.shape[1])
    return (x if x.shape[1] == y.shape[1] else as_matrix(a, y.shape[1])), y


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores of each query are, of equal scores the smaller ids."""
    order = np.lexsort((ids, -scores, query))
    q = query[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return order[rank < k]


def search_blocks(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str, block: int, tables: int = 1) -> DataFrame:
    """Run ``search(queries, rows)`` on every pair of a block of queries and a block of rows.

    Both frames have a ``vec_id``, which deals them into blocks of about
    ``block`` rows, so a frequent vector or label makes no block larger. With several
    ``tables`` both have a column ``table`` too and only meet within it. A
    row is sent once for each block of queries and a query once for each
    block of rows; no pair of them ever becomes a row by itself.
    """
    n_queries, n_rows = (df.count() / tables for df in (queries, rows))
    query_blocks = max(1, -(-int(n_queries) // QUERY_BLOCK))
    row_blocks = max(1, -(-int(n_rows) // block))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    renewed = queries.select(*[F.col(c).alias(c) for c in queries.columns])  # both frames may stem from the same one
    q = renewed.withColumn("query_block", dealt(query_blocks)).withColumn("row_block", every(row_blocks))
    r = rows.withColumn("row_block", dealt(row_blocks)).withColumn("query_block", every(query_blocks))
    keys = ["row_block", "query_block", *["table"] * (tables > 1)]
    return q.groupBy(*keys).cogroup(r.groupBy(*keys)).applyInArrow(search, schema)
