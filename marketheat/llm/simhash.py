"""Near-duplicate detection with SimHash fingerprints.

Fingerprints that differ in at most three bits are linked. Candidates come
from a grid join. A fingerprint is embedded as the number of ones in each of
its 32 two-bit segments. The Manhattan distance between two embeddings is
never more than the number of differing bits, so linked fingerprints are at
most 3 apart, and at most 1 apart in one half of the segments. The halves
are the cells of a grid, each joined with itself and the cells 1 away, and
the pairs found are verified bit by bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.llm.common import free_name, text_udf
from marketheat.llm.components import connected_components
from marketheat.session import materialize, ship_package

SHINGLE = 3
MAX_BITS = 3  # the grid join relies on this bound
_PIECE = 1 << 20  # bytes of a text handled at a time
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_LOW_BITS = 0x55555555  # the lower bit of every two-bit segment
_HALF = 16  # segments in half a fingerprint, which is a cell of the grid


def shingle_hashes(text: str, length: int) -> Iterator[np.ndarray]:
    """XXH64 hashes (seed 42) of a text's word shingles, repeats included, a piece of the text at a time.

    A to Z are lower-cased. A text with fewer words is one shingle; one without words has none.
    """
    data, start, words, short = text.encode("utf-8", "replace").lower(), 0, [], True
    while start < len(data):
        space = _SPACE.search(data, start + _PIECE)
        end = space.start() if space else len(data)
        words += data[start:end].split()
        if len(words) >= length:
            grams = zip(*(words[i:] for i in range(length)), strict=False)
            yield np.array([xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams], np.uint64)
            words, short = words[len(words) - length + 1 :], False
        start = end
    if short and words:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), 42)], np.uint64)


def fingerprint(text: str, length: int = SHINGLE) -> int:
    """The SimHash of a text as a signed 64-bit number: a bit is 1 if it is in over half of the hashes."""
    ones, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, length):
        n += len(hashes)
        for part in (hashes[i : i + _PIECE // 64] for i in range(0, len(hashes), _PIECE // 64)):
            ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def ones_by_segment(half: Column) -> Column:
    """The number of ones in each two-bit segment of half a fingerprint, in that segment's place."""
    return half.bitwiseAND(F.lit(_LOW_BITS)) + F.shiftrightunsigned(half, 1).bitwiseAND(F.lit(_LOW_BITS))


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most three bits: ``a`` and ``b``.

    ``fingerprints`` has one column of distinct numbers. The pair is found
    from the side that has fewer ones in the segment where they differ.
    """
    f = F.col(fingerprints.columns[0])
    halves = F.transform(F.array(f.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f, 32)), ones_by_segment)
    filed = fingerprints.select(f.alias("b"), F.posexplode(halves).alias("half", "cell"))

    def one_more(cell: Column) -> Column:
        """The cell itself and those with one more in a segment that isn't full."""
        free = F.array(*[F.when(F.shiftright(cell, 2 * i).bitwiseAND(F.lit(3)) < 2, cell + (1 << 2 * i)) for i in range(_HALF)])
        return F.concat(F.array(cell), F.array_compact(free))

    asking = fingerprints.select(f.alias("a"), F.posexplode(halves).alias("half", "home"))
    asking = asking.select("a", "half", "home", F.explode(one_more(F.col("home"))).alias("cell"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    once = (F.col("home") != F.col("cell")) | (F.col("a") < F.col("b"))
    return asking.join(filed, ["half", "cell"]).where(near & once).select("a", "b").distinct()


def classes(prints: DataFrame) -> DataFrame:
    """The class of every fingerprint in ``print``: that column, the class's smallest fingerprint and its smallest id.

    ``prints`` has ``id`` and ``print``. Copies have one fingerprint and are
    one row from here on. A class whose ids are all null has a null ``component``.
    """
    first = materialize(prints.groupBy("print").agg(F.min("id").alias("first")))
    nodes = connected_components(linked_fingerprints(first.select("print"))).withColumnRenamed("node", "print").join(first, "print")
    roots = nodes.groupBy("root").agg(F.min("first").alias("least"))
    linked = nodes.join(roots, "root").select("print", "root", "least")
    return first.join(linked, "print", "left").select("print", F.coalesce("root", "print").alias("root"), F.coalesce("least", "first").alias("component"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Fingerprint and class of every document: the id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Null and empty texts have fingerprint zero and are linked like any other.
    """
    ship_package(docs.sparkSession)
    prints = materialize(docs.select(F.col(doc_id).alias("id"), simhash(F.col(text), shingle).alias("print")))
    found = prints.join(classes(prints), "print")
    return found.select(F.col("id").alias(doc_id), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest id; repeated rows count as copies.

    The documents are written once with their fingerprint and a row number,
    so texts are read and hashed once and moved once, to meet the kept numbers.
    """
    ship_package(docs.sparkSession)
    row, mark = free_name(docs, "row_number"), free_name(docs, "simhash")
    kept = materialize(docs.withColumn(mark, simhash(F.col(text), shingle)).withColumn(row, F.monotonically_increasing_id()))
    prints = kept.select(F.col(doc_id).alias("id"), F.col(mark).alias("print"), F.col(row).alias("row"))
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    firsts = prints.join(classes(prints), "print").groupBy("root").agg(F.min(order)["row"].alias(row))
    return kept.join(firsts.select(row), row, "left_semi").select(*docs.columns)


def simhash(text: Column, shingle: int) -> Column:
    return text_udf(lambda: lambda t: fingerprint(t, shingle), "long", pa.int64())(text)
