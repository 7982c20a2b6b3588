"""Leading eigenvectors of a symmetric matrix by spectrum slicing.

The signs of the pivots in an LDLᵀ factorisation of ``a - shift`` tell how
many eigenvalues lie above the shift. Halving intervals by these counts
isolates each leading eigenvalue, Rayleigh quotient iteration then finds it
to full precision in a few steps, and two last counts prove which number it
has among all eigenvalues.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_PIVOT = (1 + np.sqrt(17)) / 8  # bounds the growth of entries (Bunch and Parlett, 1971)
_STEPS = 12


def count_above(a: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric matrix ``a`` are greater than ``shift``."""
    a = a - shift * np.eye(len(a))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        off = np.abs(np.tril(a, -1))
        i = int(diagonal.argmax())
        if diagonal[i] >= _PIVOT * off.max():
            if not diagonal[i]:
                break  # what is left is zero
            above += a[i, i] > 0
            pivot = [i]
        else:  # a block of two with a negative determinant: one eigenvalue on each side
            above += 1
            pivot = list(np.unravel_index(off.argmax(), off.shape))
        rest = np.setdiff1d(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
        a = (a + a.T) / 2
    return int(above)


def leading_components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest ``k`` eigenvalues that are above zero, falling, and their unit eigenvectors as rows.

    Eigenvalues that are equal up to rounding share a subspace; their vectors
    are some orthonormal basis of it. Eigenvalues within rounding of zero
    don't count. So fewer than ``k`` may come back, none for a zero matrix.
    """
    size = np.abs(a).sum(axis=1).max(initial=0.0)  # no eigenvalue is greater
    blur = 8 * len(a) * _EPS * size
    if not size:
        return np.zeros(0), np.zeros((0, len(a)))
    counts = {blur: count_above(a, blur), size + blur: 0}  # how many eigenvalues lie above each shift tried so far
    k = min(k, counts[blur])
    values, vectors = np.zeros(k), np.zeros((k, len(a)))
    for n in range(k):
        values[n], vectors[n] = _component(a, n, vectors[:n], counts, blur)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[order]


def _component(a: np.ndarray, n: int, found: np.ndarray, counts: dict[float, int], blur: float) -> tuple[float, np.ndarray]:
    """Eigenvalue ``n`` from the top, counted from 0, and its vector at right angles to those ``found``."""

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(a, shift)
        return counts[shift]

    while True:
        low = max(s for s, c in counts.items() if c > n)
        high = min((s for s, c in counts.items() if c <= n and s > low), default=low + blur)
        narrow = high - low <= blur
        if narrow or (counts[low] == n + 1 and counts.get(high) == n):
            value, vector = _refine(a, (low + high) / 2, found, blur)
            error = np.linalg.norm(a @ vector - value * vector) + blur
            if narrow or (error <= 2 * blur and above(value + error) <= n < above(value - error)):
                return value, vector
        above((low + high) / 2)  # not isolated yet, or the iteration went to another eigenvalue: halve the interval


def _refine(a: np.ndarray, shift: float, found: np.ndarray, blur: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration after two steps of inverse iteration at ``shift``."""
    vector = _across(np.random.default_rng(len(found)).normal(size=len(a)), found)
    value, best = shift, np.inf
    for step in range(_STEPS):
        tried = _across(_solve(a, value, vector, blur), found)
        quotient = float(tried @ a @ tried)
        error = np.linalg.norm(a @ tried - quotient * tried)
        if step >= 2 and error >= best:
            break
        vector, best = tried, error
        value = quotient if step >= 1 else shift
    return float(vector @ a @ vector), vector


def _solve(a: np.ndarray, shift: float, vector: np.ndarray, blur: float) -> np.ndarray:
    """``(a - shift)⁻¹ vector``, the shift moved within rounding if it is an eigenvalue to the last digit."""
    while True:
        try:
            solved = np.linalg.solve(a - shift * np.eye(len(a)), vector)
            if np.isfinite(solved).all():
                return solved
        except np.linalg.LinAlgError:
            pass
        shift += blur / 8


def _across(vector: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The unit vector of what is left of ``vector`` at right angles to those ``found``."""
    for _ in range(2):
        vector = vector / np.abs(vector).max()
        vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
    return vector
