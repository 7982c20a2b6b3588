"""Language identification by rank-order n-gram profiles.

A language's profile is the ranking of its most frequent character n-grams
(one to three characters). A document is ranked the same way and gets the
language whose profile is nearest by the out-of-place distance: the sum,
over the document's n-grams, of how far their two ranks lie apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketheat.llm.common import free_name, text_udf
from marketheat.session import ship_package

UNKNOWN = "und"
PROFILE_SIZE = 400
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_PIECE = 1 << 18  # characters counted at a time, so that memory doesn't grow with a text
_ROWS = 100  # training texts counted at a time


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, each packed into an integer (21 bits a character), and their counts.

    Case is folded and every run of other characters than letters counts as one space.
    """
    letters = f" {_NOT_LETTERS.sub(' ', text.lower()).strip()} "
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32)
    keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for i in range(0, len(codes), _PIECE):
        c = codes[i : i + _PIECE + 2].astype(np.int64)
        one = c[:_PIECE]
        two = (c[:-1] << 21 | c[1:])[:_PIECE]
        three = c[:-2] << 42 | c[1:-1] << 21 | c[2:]
        found, n = np.unique(np.concatenate([one[one != 32], two, three]), return_counts=True)
        keys, counts = (found, n) if i == 0 else merged(np.concatenate([keys, found]), np.concatenate([counts, n]))
    return keys, counts


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts summed by key, in the order of the keys."""
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, counts, len(found)).astype(np.int64)


@dataclass(frozen=True)
class Profiles:
    """Ranks of the languages' most frequent n-grams: a row for each n-gram, a column for each language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str) -> tuple[str, float]:
        """The nearest language and 1 minus its share of the largest possible distance.

        ``und`` and 0 for a text without letters, or if no language was learned.
        Of equally near languages the first by name wins.
        """
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        keys, counts = ngram_counts(text)
        top = keys[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        known = (self.grams[at] == top)[:, None]
        apart = np.where(known, np.abs(self.ranks[at] - np.arange(len(top))[:, None]), self.size)
        distance = np.minimum(apart, self.size).sum(0)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (self.size * len(top)))


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Count the n-grams of every labelled text and keep each language's ``size`` most frequent.

    Rows whose text or language is null teach nothing. Tasks count before
    anything is shuffled; the driver receives ``size`` rows per language.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, b.num_rows, _ROWS)):
            for language in batch.column("lang").unique().to_pylist():
                texts = batch.filter(pa.compute.equal(batch.column("lang"), language)).column("text")
                keys, counts = ngram_counts("\n".join(texts.to_pylist()))
                if language in totals:
                    keys, counts = merged(np.concatenate([totals[language][0], keys]), np.concatenate([totals[language][1], counts]))
                totals[language] = keys, counts
        for language, (keys, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(keys), pa.string()), pa.array(keys), pa.array(counts)], ["lang", "gram", "n"])

    usable = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    counts = usable.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    rows = counts.withColumn("rank", rank).where(F.col("rank") < size).select("lang", "gram", "rank").collect()
    languages = sorted({r["lang"] for r in rows})
    grams = np.array(sorted({r["gram"] for r in rows}), np.int64)
    ranks = np.full((len(grams), len(languages)), 2 * size, np.int64)  # farther than any rank: counts as missing
    column = {language: i for i, language in enumerate(languages)}
    for r in rows:
        ranks[np.searchsorted(grams, r["gram"]), column[r["lang"]]] = r["rank"]
    return Profiles(languages, grams, ranks, size)


def identify_languages(docs: DataFrame, profiles: Profiles, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one more column, a struct of ``lang`` and ``score``; returns the frame and that column's name."""
    ship_package(docs.sparkSession)
    found = free_name(docs, "identified")
    arrow = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def make():
        return lambda t: dict(zip(("lang", "score"), profiles.identify(t), strict=True))

    # Spark would otherwise run it once more for a filter on the result.
    once = text_udf(make, "lang string, score double", arrow).asNondeterministic()
    return docs.withColumn(found, once(F.col(text))), found
