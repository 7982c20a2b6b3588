"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
_ROWS = 500


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_udf(make: Callable[[], Callable[[str], Any]], returns: str, arrow: pa.DataType) -> Callable[..., Column]:
    """A vectorised function of one text column, null texts read as empty.

    ``make`` runs once per task, where it loads what the task needs, and
    returns the function of a single text. Texts are decoded one by one and
    results are sent on every few hundred rows, so a task holds one Arrow batch
    of texts and few results at a time.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_text = make()
        for texts in (b.slice(i, _ROWS) for b in batches for i in range(0, len(b), _ROWS)):
            yield pa.array([of_text(t.as_py() or "") for t in texts], arrow)

    return F.arrow_udf(run, returns)


def bucket_of(key: Column, n: int) -> Column:
    """``crc32(key as text) mod n``: a fixed split of rows by key; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % n
