"""Property tests of the heat score over generated populations."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketheat.operators.scoring import heat_score

value = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
population = st.lists(st.tuples(value, value), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=population)
def test_scores_stay_in_range_and_nulls_follow_missing_features(spark, rows):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "id int, a double, b double")
    got = {r["id"]: r["heat_score"] for r in heat_score(df, {"a": 1.5, "b": -0.5}).collect()}
    for i, (a, b) in enumerate(rows):
        if a is None or b is None:
            assert got[i] is None
        else:
            assert got[i] is not None and 0.0 <= got[i] < 100.0 + 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.floats(-100, 100), st.floats(-100, 100)), min_size=2, max_size=30))
def test_scores_do_not_depend_on_row_order(spark, rows):
    data = [(i, a, b) for i, (a, b) in enumerate(rows)]
    fwd = spark.createDataFrame(data, "id int, a double, b double")
    rev = spark.createDataFrame(list(reversed(data)), "id int, a double, b double").repartition(3)
    w = {"a": 1.0, "b": 1.0}
    x = {r["id"]: r["heat_score"] for r in heat_score(fwd, w).collect()}
    y = {r["id"]: r["heat_score"] for r in heat_score(rev, w).collect()}
    assert all(abs(x[k] - y[k]) < 1e-6 for k in x)
