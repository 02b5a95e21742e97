"""Whitened vectors against sums in plain fractions."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from feedline.llm.whitening import covariances, squares, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, label int"


def fixed(row):
    return [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in row]


def matrix(xs):
    n, size = len(xs), len(xs[0])
    means = [Fraction(sum(x[i] for x in xs), n) for i in range(size)]
    return np.array(
        [[float(sum((x[i] - means[i]) * (x[j] - means[j]) for x in xs) / n) for j in range(size)] for i in range(size)]
    )


def sample(n=60, size=5):
    rng = np.random.default_rng(3)
    return (rng.normal(size=(n, size)) @ rng.normal(size=(size, size))).tolist()


def test_covariances_from_sums_of_squares():
    for scale in (1, 1 << 44):  # the larger ones need more than 64 bits
        x = np.random.default_rng(1).integers(-90, 90, (40, 6)) * scale
        centre = x.sum(axis=0) // 40
        found = covariances(40, 6, (x.sum(axis=0) % 40).tolist(), squares(x - centre))
        assert np.allclose(found, matrix(x.tolist()), rtol=1e-14, atol=0)


def test_whitened_vectors_match_plain_sums(spark):
    good = sample()
    good += [good[0]] * 20
    bad = [None, [], [None] * 5, [1.0, 2.0], [math.nan, 1.0, 1.0, 1.0, 1.0], [math.inf] * 5, [1.0, -1e30, 1.0, 1.0, 1.0]]
    rows = [(k, v, "clashes", 4) for k, v in enumerate(good + bad)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), components=4)
    assert found.columns == ["vec_id", "label", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = found.collect()

    xs = [fixed(v) for v in good]
    n, sums = len(xs), [sum(c) for c in zip(*xs)]
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in range(n) for c in range(1, 5)]
    deviations = [sum((n * v - s) ** 2 for v, s in zip(x, sums)) for x in xs]
    assert all(r.n == n and r.deviation == deviations[r.vec_id] and r.identity_error < 1e-9 for r in rows)

    values, vectors = np.linalg.eigh(matrix(xs))
    centred = np.array([[float(Fraction(n * v - s, n)) for v, s in zip(x, sums)] for x in xs])
    for k in range(1, 5):
        got = np.array([r.whitened for r in sorted(rows, key=lambda r: r.vec_id) if r.component == k])
        want = centred @ vectors[:, -k] / math.sqrt(values[-k])
        assert np.allclose(got, want, atol=1e-9) or np.allclose(got, -want, atol=1e-9)
        (explained,) = {r.explained for r in rows if r.component == k}
        assert explained == pytest.approx(values[-k] / values.sum(), rel=1e-12)


def test_vectors_that_do_not_vary(spark):
    flat = [[v[0], 2.0, v[0]] for v in sample()]
    assert {r.component for r in whiten(spark.createDataFrame([(1, v, "", 4) for v in flat], SCHEMA)).collect()} == {1}
    for none in ([], [(1, [1.0, 2.0], "", 4)] * 3, [(1, None, "", 4)]):
        empty = whiten(spark.createDataFrame(none, SCHEMA))
        assert empty.collect() == [] and "whitened" in empty.columns
