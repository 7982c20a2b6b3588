"""Numbers rows in groups of any size, and gives running sums, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketheat.llm.common import free_name
from marketheat.session import materialize

BLOCK_BITS = 16  # rows are counted in blocks of at most 2**16


def numbered(df: DataFrame, group: list[str], name: str) -> DataFrame:
    """``df`` with ``name``: the row's number in its group, from 0 without gaps.

    Rows are stored once and numbered by where they were stored, so equal
    rows get numbers of their own. Every block of stored rows is numbered by
    itself; the counts of the blocks before it are added. The largest task
    reads a block, or one number for each block. A null is a group like any other.
    """
    place = free_name(df, "place")
    stored = materialize(df.withColumn(place, F.monotonically_increasing_id()))
    return with_running(stored, group, F.shiftright(place, BLOCK_BITS), [place], {name: F.lit(1)}).withColumn(name, F.col(name) - 1).drop(place)


def with_running(df: DataFrame, group: list[str], block: Column, order: list[str], values: dict[str, Column]) -> DataFrame:
    """``df`` with running sums of ``values`` in the order of ``order`` within each group, the row's own value included.

    ``block`` deals each group into stretches that follow each other in that
    order and fit a task. ``df`` is read twice, so it should be a stored table.
    """
    at = free_name(df, "block")
    taken = {v: free_name(df, f"{v}_before") for v in values}
    rows = df.withColumn(at, block)
    keys = [*group, at]
    of_block = {k: free_name(rows, f"{k}_of_block") for k in keys}
    sums = rows.groupBy(*keys).agg(*[F.sum(value).alias(v) for v, value in values.items()])
    earlier = Window.partitionBy(*group).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*[F.col(k).alias(b) for k, b in of_block.items()], *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(b) for v, b in taken.items()])
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.select("*", *[F.sum(value).over(inside).alias(v) for v, value in values.items()])
    same = [F.col(k).eqNullSafe(F.col(b)) for k, b in of_block.items()]
    joined = summed.join(before, same)
    return joined.select(*df.columns, *[(F.col(v) + F.col(b)).alias(v) for v, b in taken.items()])


def in_order(df: DataFrame, by: list[str], place: str) -> DataFrame:
    """``df`` stored in the order of ``by``, with ``place``: numbers that rise in that order, with gaps."""
    return materialize(df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(place, F.monotonically_increasing_id()))


def with_next(df: DataFrame, place: str, columns: list[str], name: str) -> DataFrame:
    """A table stored by ``in_order``, with ``name``: the given columns of the row that follows in the whole table.

    Each block of rows looks up its own; only its last row needs the first row of the next block.
    """
    at, head, of_block = (free_name(df, c) for c in ("block", "head", "of_block"))
    rows = df.withColumn(at, F.shiftright(place, BLOCK_BITS))
    row = F.struct(*columns)
    firsts = rows.groupBy(at).agg(F.min_by(row, place).alias(head))
    heads = firsts.select(F.col(at).alias(of_block), F.lead(head).over(Window.partitionBy().orderBy(at)).alias(head))
    inside = rows.withColumn(name, F.lead(row).over(Window.partitionBy(at).orderBy(place)))
    joined = inside.join(heads, F.col(at) == F.col(of_block))
    return joined.select(*df.columns, F.coalesce(name, head).alias(name))
