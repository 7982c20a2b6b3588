"""Matching names by their words, against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from marketheat.operators.name_matching import similar_sets, word_set
from marketheat.plans import metros
from tests.conftest import duck, duck_rows, same_rows, spark_rows, table_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crosswalk_matches_all_pairs(spark, folder):
    path = table_dir(folder)
    same_rows(spark_rows(metros.metro_crosswalk(spark, path)), duck_rows(duck(path), metros.METRO_NAME_PAIRS))


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.6, 1.0])
def test_no_similar_pair_is_missed(spark, threshold):
    rng = random.Random(3)
    sides = [[sorted(rng.sample("abcdefghij", rng.randrange(0, 7))) for _ in range(120)] for _ in range(2)]
    left, right = (spark.createDataFrame([(s,) for s in side] + [(None,)], "words array<string>") for side in sides)
    got = {(tuple(r[0]), tuple(r[1])): r[2] for r in similar_sets(left, right, threshold).collect()}
    want = {(tuple(a), tuple(b)): len({*a} & {*b}) / len({*a} | {*b}) for a in sides[0] for b in sides[1] if a and b}
    assert got == pytest.approx({pair: s for pair, s in want.items() if s >= threshold})


def test_words(spark):
    rows = spark.createDataFrame([("Łódź-Süd, TX  tx 2nd",), ("--",), (None,)], "name string")
    assert [r[0] for r in rows.select(word_set(rows["name"])).collect()] == [["2nd", "süd", "tx", "łódź"], [], None]
