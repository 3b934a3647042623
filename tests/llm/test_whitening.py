"""Whitening against numpy on small vectors made up for the test."""

import math
import random
from decimal import Decimal

import numpy as np

from shopfloor.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def made_up_rows(count=300, size=5):
    rng = random.Random(3)
    rows = []
    for k in range(count):
        base = rng.gauss(0, 1)
        rows.append((k, [float(np.float32(base * (i + 1) + rng.gauss(0, 0.5) + 100 * i)) for i in range(size)], "old"))
    odd = [(1000, None, None), (1001, [1.0, None, 2.0, 3.0, 4.0], None), (1002, [1.0, math.nan, 2.0, 3.0, 4.0], None), (1003, [math.inf] * 5, None), (1004, [], None), (1005, [1.0, 2.0], None), (None, *rows[0][1:]), rows[1]]
    return rows, odd


def test_equals_numpy(spark):
    rows, odd = made_up_rows()
    vectors = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    fit = whitening.fit_whitening(vectors, components=3)
    found = whitening.whiten(vectors, fit).collect()
    used = rows + odd[-2:]
    x = np.floor(64 * np.array([v for _, v, _ in used])).astype(int) + 1_000_000
    assert fit.count == len(found) == len(used) and fit.sums == x.sum(axis=0).tolist()
    gaps = x - x.mean(axis=0)
    spread, axes = np.linalg.eigh(gaps.T @ gaps / len(x))
    np.testing.assert_allclose(fit.variances, spread[::-1][:3], rtol=1e-9)
    np.testing.assert_allclose(fit.total_variance, spread.sum(), rtol=1e-12)
    want = gaps @ axes[:, ::-1][:, :3] / np.sqrt(spread[::-1][:3])
    white = {r["vec_id"]: r["whitened"] for r in found}
    got = np.array([white[k]["values"] for k, _, _ in used])
    np.testing.assert_allclose(np.abs(got), np.abs(want), atol=1e-6)
    exact = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [white[k]["deviation"] for k, _, _ in used] == [Decimal(int(v)) for v in exact]
    assert whitening.identity_error(vectors, fit) < 1e-9


def test_sums_beyond_64_bits_stay_exact(spark):
    rows = [(1, [2.0**39, 0.0]), (2, [-(2.0**39), 1.0]), (3, [2.0**38, 5.0])]
    fit = whitening.fit_whitening(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    x = [[int(64 * v) + 1_000_000 for v in vector] for _, vector in rows]
    sums = [sum(c) for c in zip(*x)]
    spread = sum((3 * v[i] - sums[i]) ** 2 for v in x for i in (0, 1))
    assert fit.sums == sums and fit.total_variance == spread / 27
    assert sum(map(int, fit.deviations(np.array(x)).to_pylist())) == spread


def test_tables_without_spread_or_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>")
    fit = whitening.fit_whitening(same)
    assert [r["whitened"]["values"] for r in whitening.whiten(same, fit).collect()] == [[]] * 3
    assert whitening.identity_error(same, fit) == 0
    for none in (same.where("false"), same.where("false").union(spark.createDataFrame([(1, None)], same.schema))):
        assert whitening.fit_whitening(none) is None
        assert whitening.whiten(none, None).count() == 0
