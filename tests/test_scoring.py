"""Heat score, winsorizing and cross-section behaviour on small built tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marketheat.operators.scoring import cross_section, feature_bounds, heat_score

W = {"a": 1.0, "b": -1.0}


def scores(spark, rows, weights=W):
    df = spark.createDataFrame(rows, "id int, a double, b double")
    return [r["heat_score"] for r in heat_score(df, weights).orderBy("id").collect()]


def test_scores_worked_by_hand(spark):
    # a is clipped to 0.08..7.96 and b to 1.02..4.98 (1st and 99th percentiles of 0, 4, 8 and of 3, 1, 5).
    # Scaled: a 0, 0.497462, 1 and b 0.5, 0, 1; so a - b is -0.5, 0.497462, 0.
    s = scores(spark, [(1, 0.0, 3.0), (2, 4.0, 1.0), (3, 8.0, 5.0), (4, None, 9.0), (5, 90.0, None)])
    assert s[3:] == [None, None]
    assert [round(x, 4) for x in s[:3]] == [0.0, 100.0, 50.0]


def test_one_misprint_moves_the_others_little(spark):
    # Of 301 rows the 99th percentile is the 298th, so one misprint (a price typed a thousand times over) sets no bound.
    rows = [(i, 100.0 + i % 7, 1.0) for i in range(300)]
    clean = scores(spark, [*rows, (300, 106.0, 1.0)])
    misprint = scores(spark, [*rows, (300, 106000.0, 1.0)])
    assert clean == misprint


def test_a_feature_that_nobody_reports(spark):
    assert scores(spark, [(7, 3.0, None), (8, 4.0, None), (9, None, None)]) == [None] * 3


def test_single_valid_row_scores_zero(spark):
    s = scores(spark, [(1, 4.0, 2.0), (2, None, 1.0)])
    assert s[0] == 0.0 and s[1] is None


def test_nan_is_not_a_value(spark):
    from marketheat.functions.columns import as_double

    df = spark.createDataFrame([(1, float("nan")), (2, 2.0)], "id int, a double").select("id", as_double("a").alias("a"))
    assert [r["a"] for r in df.orderBy("id").collect()] == [None, 2.0]


def test_grouped_scores_equal_separate_scores(spark):
    rows = [(g, i, float(i * (g + 1)), float((i * 7) % 5)) for g in range(2) for i in range(12)]
    df = spark.createDataFrame(rows, "g int, id int, a double, b double")
    grouped = {(r["g"], r["id"]): r["heat_score"] for r in heat_score(df, W, by=["g"]).collect()}
    for g in range(2):
        one = heat_score(df.where(F.col("g") == g), W).collect()
        for r in one:
            assert math.isclose(r["heat_score"], grouped[(g, r["id"])], abs_tol=1e-9)


def test_score_does_not_depend_on_partitioning(spark):
    rows = [(i, float((i * 37) % 101), float((i * 11) % 13)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    one = {r["id"]: r["heat_score"] for r in heat_score(df.coalesce(1), W).collect()}
    many = {r["id"]: r["heat_score"] for r in heat_score(df.repartition(7), W).collect()}
    assert all(math.isclose(one[k], many[k], abs_tol=1e-9) for k in one)


def test_cross_section_means_repeats_and_latest_name(spark):
    import datetime as dt

    rows = [
        ("00001", "old name, tx", dt.date(2026, 7, 1), 1.0),
        ("00001", "b town, tx", dt.date(2026, 8, 1), 3.0),
        ("00001", "a town, tx", dt.date(2026, 8, 1), 3.0),
        ("00001", None, dt.date(2026, 9, 1), None),
        ("00001", None, dt.date(2026, 9, 1), 5.0),
    ]
    df = spark.createDataFrame(rows, "_zip string, zip_name string, _period date, m double")
    r = cross_section(df, "_zip", "zip_name", ["m"]).first()
    assert r["zip_name"] == "b town, tx"
    assert r["m"] == 3.0 and r["data_months"] == 3


def test_sketched_bounds_stay_within_rank_error(spark):
    n = 5000
    rows = [(i, float((i * 7919) % n), 1.0) for i in range(n)]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    b = {r["feature"]: r for r in feature_bounds(df, ["a"], approx=True).collect()}["a"]
    vals = sorted(float((i * 7919) % n) for i in range(n))
    for p, got in ((0.01, b["lo"]), (0.99, b["hi"])):
        pos = 1 + p * (n - 1)
        rank = vals.index(got) + 1
        assert abs(rank - pos) <= math.ceil(0.01 * n)


def test_winsorize_clips_to_quantiles_and_keeps_nulls(spark):
    from marketheat.operators.scoring import winsorize

    rows = [(i, float(i)) for i in range(101)] + [(101, None)]
    df = spark.createDataFrame(rows, "id int, a double")
    got = {r["id"]: r["a"] for r in winsorize(df, ["a"]).collect()}
    assert got[0] == 1.0 and got[100] == 99.0 and got[50] == 50.0 and got[101] is None
