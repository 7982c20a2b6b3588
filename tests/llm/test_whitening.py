"""Components against NumPy's dense eigensolver, and whitened vectors against a plain version."""

from __future__ import annotations

import numpy as np
import pytest

from marketheat.llm import queries, whitening
from marketheat.llm.spectrum import count_above, leading_components

RNG = np.random.default_rng(7)
TURN = np.linalg.qr(RNG.normal(size=(30, 30)))[0]
SPECTRA = {
    "random": RNG.normal(size=30) ** 2,
    "equal": np.ones(30),
    "nearly equal": np.r_[2 + 1e-13 * np.arange(5), 1e-3 * np.ones(3), np.zeros(22)],
    "graded": 10.0 ** -np.arange(30),
    "none": np.zeros(30),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_components(name):
    a = TURN @ np.diag(SPECTRA[name]) @ TURN.T
    a = (a + a.T) / 2
    values, vectors = leading_components(a, 8)
    want = np.sort(SPECTRA[name])[::-1][:8]
    assert len(values) == (want > 1e-13).sum()
    assert values == pytest.approx(want[: len(values)], abs=1e-13 * (1 + want[0]))
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max(initial=0) < 1e-14
    assert np.abs(vectors @ a - values[:, None] * vectors).max(initial=0) < 1e-14 * (1 + want[0])


def test_counts_of_indefinite_matrices():
    for _ in range(200):
        a = RNG.integers(-3, 4, size=(7, 7)).astype(float)
        a = a + a.T
        shift = RNG.normal() * 4
        assert count_above(a, shift) == (np.linalg.eigvalsh(a) > shift).sum()


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_whitened_embeddings(spark, folder, request):
    folder = request.getfixturevalue(folder)
    kept = [(r["vec_id"], r["embedding"]) for r in queries.table(spark, folder, "embeddings").collect() if r["embedding"] and all(c is not None and np.isfinite(c) for c in r["embedding"])]
    x = np.floor(64 * np.array([v for _, v in kept], float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = np.abs((x - sums / n) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16]))
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    rows = queries.whitened_embeddings(spark, folder).collect()
    assert len(rows) == 16 * len(kept)
    place = {vec_id: i for i, (vec_id, _) in enumerate(kept)}
    for r in rows:
        i, c = place[r["vec_id"]], r["component"] - 1
        assert (r["n"], r["deviation"]) == (n, deviation[i])
        assert abs(r["whitened"]) == pytest.approx(want[i, c], abs=1e-8)
        assert r["explained"] == pytest.approx(values[::-1][c] / values.sum(), rel=1e-10)
        assert 0 <= r["identity_error"] < 1e-9


def test_few_short_and_missing_vectors(spark):
    rows = [(1, [1.0, 0.0, 5.0]), (2, [3.0]), (3, None), (4, [3.0, 0.0, 0.0]), (1, [1.0, 0.0, 5.0])]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>")
    learned = whitening.learn_whitening(df, "v", 5)
    assert (learned.n, len(learned.variances)) == (3, 1)
    got = [r[0] for r in df.select(learned.apply(df["v"])).collect()]
    assert got[2] is None and got[0] == got[4] and got[1] == got[3] == pytest.approx([-got[0][0] / 2])
    for few in (df.limit(1), df.limit(0)):
        assert len(whitening.learn_whitening(few, "v", 5).variances) == 0
