"""Whitening against plain eigenvectors, and exact spectra, on small invented vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from edittally.llm.spectrum import join_remainders, largest_roots, null_vectors, polynomial_modulo, primes, primes_needed
from edittally.llm.whitening import fit_whitening, rounded, whitened_components

COLUMNS = "vec_id long, embedding array<double>, component string"


def spectrum(matrix, most=16):
    moduli = primes(primes_needed(matrix))
    polynomial = join_remainders(polynomial_modulo(matrix, moduli), moduli)
    return polynomial, list(largest_roots(polynomial, most))


def test_polynomial_and_repeated_roots():
    assert spectrum(np.array([[2, 1], [1, 2]], object))[0] == [1, -4, 3]
    matrix = np.diag([5, 5, 5, 3, 1, 0, 10**30]).astype(object)
    roots = spectrum(matrix)[1]
    assert [root / 2**scale for root, scale in roots] == pytest.approx([1e30, 5, 5, 5, 3, 1], rel=1e-15)
    basis = null_vectors(matrix, *roots[1], 3)
    assert np.allclose(basis @ basis.T, np.eye(3)) and np.allclose(basis[:, 3:], 0)
    assert spectrum(np.zeros((3, 3), object)) == ([1, 0, 0, 0], [])


def test_whitening_equals_plain_eigenvectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).tolist()
    odd = [None, [None] * 20, [math.nan] * 20, [math.inf] + [0.0] * 19, [], [1.0, 2.0], vectors[0], vectors[0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], COLUMNS).repartition(3)
    rows = whitened_components(table).collect()

    x = np.floor(64 * np.array(vectors)) + 1_000_000
    n, sums = len(vectors), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((x - x.mean(axis=0)).T, bias=True))
    whitened = (x - x.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert len(rows) == 302 * 16
    for i in (306, 307):
        assert sorted(r[1:5] for r in rows if r.vec_id == i) == sorted(r[1:5] for r in rows if r.vec_id == 0)
    got = np.zeros((n, 16))
    for r in rows:
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        if r.vec_id < n:
            got[r.vec_id, r.component - 1] = r.whitened
            assert r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
    signs = np.sign((got * whitened[:, :16]).sum(axis=0))
    assert np.allclose(got * signs, whitened[:, :16], atol=1e-8)


def test_large_numbers_stay_exact(spark):
    vectors = [[3e9, 1.0], [-2e9, 5.25], [7.5, -1e9]]
    steps = rounded(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    model, _ = fit_whitening(steps)
    x = np.array([[int(64 * v) for v in vector] for vector in vectors], object)
    want = {i: int(((3 * x[i] - x.sum(axis=0)) ** 2).sum()) for i in range(3)}
    assert {r.vec_id: int(r.deviation) for r in model.apply(steps).collect()} == want and max(want.values()) > 2**63


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [0.5, 1.0], "")], [(1, [2.0], ""), (2, [2.0], "")], [(1, [], "")]])
def test_nothing_varies(spark, rows):
    assert whitened_components(spark.createDataFrame(rows, COLUMNS)).count() == 0
