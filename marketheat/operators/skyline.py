"""Rows that no other row beats on every feature at once.

Each task first keeps the unbeaten points of its own partition, which are
few. Blocks of these candidates are then compared with each other in
parallel, so neither a task nor the session's driver ever holds all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketheat.session import materialize, ship_package

BLOCK = 4096  # candidates compared in one task at a time
_AT_ONCE = 256


def beaten(points: np.ndarray, rivals: np.ndarray) -> np.ndarray:
    """Which points some rival beats: nowhere worse, somewhere better."""
    out = np.zeros(len(points), bool)
    for i in range(0, len(points), _AT_ONCE):
        some = points[i : i + _AT_ONCE, None]
        for j in range(0, len(rivals), BLOCK):
            against = rivals[None, j : j + BLOCK]
            out[i : i + _AT_ONCE] |= ((against >= some).all(2) & (against > some).any(2)).any(1)
    return out


def unbeaten(points: np.ndarray) -> np.ndarray:
    """The points that no other of them beats."""
    points = points[np.lexsort(points.T[::-1])[::-1]]  # no point is beaten by a later one
    kept = points[:0]
    for i in range(0, len(points), _AT_ONCE):
        some = points[i : i + _AT_ONCE]
        some = some[~beaten(some, kept)]
        kept = np.concatenate([kept, some[~beaten(some, some)]])
    return kept


def undominated(rows: DataFrame, directions: dict[str, float], block: int = BLOCK) -> DataFrame:
    """The ``rows`` that no other row beats on all features of ``directions``.

    More is better where a feature's direction is positive, less where it is
    negative. Rows with a null feature neither stay nor beat others. Rows
    that are equal on all features don't beat each other, so all of them stay
    or go.
    """
    ship_package(rows.sparkSession)
    features = list(directions)
    signed = [(F.col(f) if d > 0 else -F.col(f)).cast("double") for f, d in directions.items()]
    names = [f"point_{i}" for i in range(len(features))]
    known = rows.dropna(subset=features)
    points = known.select(*[s.alias(n) for s, n in zip(signed, names, strict=True)]).distinct()

    def matrix(t: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.stack([t[n].to_numpy(zero_copy_only=False) if isinstance(t, pa.RecordBatch) else t[n].to_numpy() for n in names], axis=1)

    def best_of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, len(names)))
        for b in batches:
            kept = unbeaten(np.concatenate([kept, matrix(b)]))
        yield pa.RecordBatch.from_arrays(list(kept.T.copy()), names=names)

    def beaten_ones(own: pa.Table, rivals: pa.Table) -> pa.Table:
        return own.select(names).filter(pa.array(beaten(matrix(own), matrix(rivals))))

    candidates = materialize(points.mapInArrow(best_of_partition, points.schema))
    blocks = -(-candidates.count() // block) or 1
    dealt, every = F.pmod(F.xxhash64(*names), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = candidates.select("*", dealt.cast("int").alias("own_block"), every.alias("rival_block"))
    rivals = candidates.select("*", dealt.cast("int").alias("rival_block"), every.alias("own_block"))
    keys = ["own_block", "rival_block"]
    lost = own.groupBy(*keys).cogroup(rivals.groupBy(*keys)).applyInArrow(beaten_ones, points.schema)
    best = candidates.join(lost.distinct(), names, "left_anti")
    same = [s == best[n] for s, n in zip(signed, names, strict=True)]
    return known.join(best, same, "left_semi")
