"""Whitens embeddings: their leading principal components, each scaled to variance one.

Sums and products are added up in tasks, so the driver sees one matrix of
the embeddings' width, whose leading eigenvectors spectrum slicing finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.llm.spectrum import leading_components
from marketheat.llm.vectors import as_matrix
from marketheat.session import materialize, ship_package


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` distinct vectors: their sums, and each component's unit vector and variance."""

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vector: Column) -> Column:
        """A vector's place along each component, as an array of doubles; null for a null vector."""
        mean, scaled = mean_of(self.sums, self.n), self.components / np.sqrt(self.variances)[:, None]

        def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                there = vectors.drop_null()
                values = iter((as_matrix(there, len(mean)) - mean) @ scaled.T)
                yield pa.array([next(values) if ok else None for ok in vectors.is_valid().to_pylist()], pa.list_(pa.float64()))

        return F.arrow_udf(project, "array<double>")(vector)


def mean_of(sums: list, n: int) -> np.ndarray:
    return np.array([total / n for total in sums], float)


def covariance(vectors: DataFrame) -> tuple[int, list, np.ndarray]:
    """How many vectors the only column holds, their sum in each dimension, and their covariance with divisor ``n``.

    Sums of whole numbers are exact. Vectors are centred before they are
    multiplied. Shorter vectors count as ending in zeros.
    """
    column = vectors.columns[0]
    n = vectors.count()
    found = vectors.select(F.posexplode(column).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("total")).collect()
    sums = [r["total"] for r in sorted(found)]
    width, mean = len(sums), mean_of(sums, max(n, 1))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = as_matrix(batch.column(0), width) - mean
            total += centred.T @ centred
        yield pa.record_batch({"at": np.arange(width * width), "total": total.ravel()})

    parts = vectors.mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    flat = np.zeros(width * width)
    for r in parts.collect():
        flat[r["at"]] = r["total"]
    matrix = flat.reshape(width, width) / max(n, 1)
    return n, sums, (matrix + matrix.T) / 2


def learn_whitening(vectors: DataFrame, column: str, k: int) -> Whitening:
    """The ``k`` components with the most variance among the distinct vectors of a column.

    Repeated vectors count once and nulls don't count; components must be
    finite numbers. Components are numbered by falling variance. Those
    without variance can't be scaled and are left out, so there are fewer
    than ``k`` if the vectors span fewer dimensions, and none for an empty
    table or a single vector.
    """
    ship_package(vectors.sparkSession)
    distinct = materialize(vectors.where(F.col(column).isNotNull()).select(column).distinct())
    n, sums, matrix = covariance(distinct)
    variances, components = leading_components(matrix, k)
    explained = variances / max(np.trace(matrix), np.finfo(float).tiny)
    learned = Whitening(n, sums, components, variances, explained, 0.0)
    if not len(variances):
        return learned
    white = covariance(distinct.select(learned.apply(F.col(column)).alias("white")))[2]
    return Whitening(n, sums, components, variances, explained, float(np.abs(white - np.eye(len(white))).max()))
