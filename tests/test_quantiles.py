"""Exact quantiles against NumPy's, with ties, skewed groups and missing values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketheat.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.01, 0.5, 0.99, 1.0]


@pytest.mark.parametrize("n", [1, 2, 7, 3999, 4001, 60000])
def test_equal_to_numpy(spark, n):
    rng = np.random.default_rng(n)
    a = rng.normal(size=n)
    b = np.where(rng.random(n) < 0.4, 0.5, rng.random(n).round(3))  # two fifths are one value
    df = spark.createDataFrame(list(zip(a.tolist(), b.tolist())), "a double, b double").repartition(7)
    got = exact_quantiles(df, ["a", "b"], PROBS).first()
    np.testing.assert_allclose(got["a"], np.quantile(a, PROBS), rtol=1e-12, atol=1e-12)
    np.testing.assert_allclose(got["b"], np.quantile(b, PROBS), rtol=1e-12, atol=1e-12)


def test_groups_with_missing_values(spark):
    df = spark.range(20000).select(
        F.when(F.col("id") % 3 > 0, F.lit("big")).alias("g"),
        F.when(F.col("id") % 2 == 0, F.col("id").cast("double")).alias("a"),
        F.lit(None).cast("double").alias("b"),
    )
    got = {r["g"]: r for r in exact_quantiles(df, ["a", "b"], [0.5], ["g"]).collect()}
    ids = np.arange(0, 20000, 2)
    assert got["big"]["a"] == [np.median(ids[ids % 3 > 0])] and got[None]["a"] == [np.median(ids[ids % 3 == 0])]
    assert got["big"]["b"] == [None]


def test_no_rows_at_all(spark):
    assert exact_quantiles(spark.createDataFrame([], "a double"), ["a"], [0.5]).first()["a"] == [None]
