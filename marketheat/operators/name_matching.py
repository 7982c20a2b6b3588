"""Joins texts that share most of their words, without comparing all pairs.

Two word sets can only reach a similarity if they share one of their rarest
words: as many of these as the threshold leaves room to miss. So sets are
joined on the rare words alone, and only pairs that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}]+"


def word_set(text: Column) -> Column:
    """The distinct runs of letters and digits of a text in lower case, sorted; null for a null text."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))))


def _rarest_first(sets: DataFrame) -> DataFrame:
    """``words`` and ``rarest``: the same words, those in few sets first."""
    single = sets.select("words", F.explode("words").alias("word"))
    counts = single.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    ranked = single.join(counts, "word").groupBy("words").agg(F.array_sort(F.collect_list(F.struct("sets", "word"))).alias("ranked"))
    return ranked.select("words", F.col("ranked.word").alias("rarest"))


def similar_sets(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Pairs of word sets whose Jaccard similarity is at least ``threshold``.

    Both frames have a column ``words`` as ``word_set`` gives it; repeated and
    empty sets are compared once and not at all. Returns ``left_words``,
    ``right_words`` and ``similarity``, a row for each pair of distinct sets.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    left, right = (df.select("words").where(F.size("words") > 0).distinct() for df in (left, right))
    ranked = _rarest_first(left.union(right).distinct())
    n = F.size("rarest")
    needed = F.ceil(n * threshold - 1e-9)  # words that a similar set must share
    prefixes = ranked.withColumn("prefix", F.slice("rarest", F.lit(1), (n - needed + 1).cast("int"))).select("words", "prefix")

    def filed(sets: DataFrame, side: str) -> DataFrame:
        found = prefixes.join(sets, "words", "left_semi")
        return found.select(F.col("words").alias(f"{side}_words"), F.col("prefix").alias(f"{side}_prefix"), F.explode("prefix").alias("word"))

    met = filed(left, "left").join(filed(right, "right"), "word")
    once = F.get(F.array_intersect("left_prefix", "right_prefix"), F.lit(0)) == F.col("word")  # of several shared rare words the first counts
    shared = F.size(F.array_intersect("left_words", "right_words"))
    similarity = shared / (F.size("left_words") + F.size("right_words") - shared)
    return met.where(once).select("left_words", "right_words", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
