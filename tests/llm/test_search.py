"""Both vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from marketheat.llm import exact_search, near_search, queries


def brute_force(vectors: dict[int, np.ndarray], asked: list[int], k: int) -> list[tuple]:
    rows = []
    for q in asked:
        scores = sorted((-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
        rows += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(rows)


def read(spark, folder) -> dict[int, np.ndarray]:
    rows = queries.table(spark, folder, "embeddings").collect()
    kept = {r["vec_id"]: r["embedding"] for r in rows if r["embedding"] and None not in r["embedding"]}
    return {i: np.array(v, float) for i, v in kept.items() if np.isfinite(v).all()}


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_exact_search_of_all_vectors(spark, folder, request):
    folder = request.getfixturevalue(folder)
    vectors = {i: np.floor(64 * v) for i, v in read(spark, folder).items()}
    assert sorted(map(tuple, queries.exact_top_k(spark, folder).collect())) == brute_force(vectors, [i for i in vectors if i % 20 == 0], 20)


def test_recall_of_hashing(spark, sample):
    vectors = read(spark, sample)
    true = {(q, i): s for q, _, i, s in brute_force(vectors, [i for i in vectors if i % 20 == 0], 20)}
    rows = queries.nearest_neighbours(spark, sample).collect()
    assert len(rows) == len(true)
    assert sum((r["query_id"], r["vec_id"]) in true for r in rows) >= 0.9 * len(true)
    for r in rows:
        assert r["score"] == pytest.approx(float(vectors[r["query_id"]] @ vectors[r["vec_id"]]), abs=1e-12)


@pytest.mark.parametrize("search", [exact_search.top_k, near_search.nearest])
def test_ties_repeats_and_few_rows(spark, search):
    rows = [(5, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (9, [1.0, 0.0]), (3, [2.0, 1.0]), (4, [-3.0])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = sorted(map(tuple, search(df.where("vec_id = 1"), df, 3).collect()))
    assert found == [(1, 1, 3, 2.0), (1, 2, 5, 1.0), (1, 3, 9, 1.0)]
    assert len(search(df.where("vec_id = 9"), df, 20).collect()) >= 3
    assert search(df.where("vec_id = 77"), df, 3).count() == 0
    assert search(df.where("vec_id = 1"), df.limit(0), 3).count() == 0


def test_many_copies_of_one_vector(spark):
    rng = np.random.default_rng(2)
    vectors = {i: np.round(9 * rng.normal(size=8)) if i % 3 else np.ones(8) for i in range(900)}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, vector array<double>")
    asked = df.where("vec_id % 50 = 0")
    assert sorted(map(tuple, exact_search.top_k(asked, df, 7).collect())) == brute_force(vectors, list(range(0, 900, 50)), 7)


@pytest.mark.parametrize("n", [1, 10, 21, 30])
def test_few_vectors_are_all_found(spark, n):
    """Vectors of many components lie in many buckets; still every query gets as many rows as there are."""
    rng = np.random.default_rng(n)
    vectors = {i: rng.normal(size=64) for i in range(n)}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, vector array<double>")
    got = sorted(map(tuple, near_search.nearest(df, df, 20).collect()))
    assert len(got) == n * min(20, n - 1)
    if n <= 20:
        assert [r[:3] for r in got] == [r[:3] for r in brute_force(vectors, list(vectors), 20)]
