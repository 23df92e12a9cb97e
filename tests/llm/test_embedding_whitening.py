"""Whitened embeddings against numpy's eigenvalues of the whole covariance."""

import math

import numpy as np
import pytest

from vitrine.llm.embedding_whitening import components, in_steps, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def _whiten(table, most=32):
    return whiten(table.select("vec_id", in_steps(table.embedding).alias("steps"), "n"), most)


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_components_are_eigenvectors(size):
    rng = np.random.default_rng(size)
    x = rng.normal(size=(3 * size, size)) * np.logspace(0, -4, size)
    x[:, -1] = x[:, 0]  # a dimension that adds nothing
    covariance = x.T @ x
    values, axes = components(covariance)
    assert len(values) == max(1, size - 1)
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][: len(values)], rtol=1e-6, atol=0)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-6)
    assert np.allclose(covariance @ axes, axes * values, atol=1e-12 * values[0])


def test_whitened_rows(spark):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(data)] + [(0, data[0].tolist(), "again"), (None, data[1].tolist(), None)]
    odd = [(900, None, ""), (901, [], ""), (902, [None] * 6, ""), (903, [math.nan] * 6, ""), (904, [math.inf] * 6, ""), (905, [1.0], "")]
    got = _whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), most=4).collect()
    assert len(got) == 4 * len(rows)

    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v, _ in rows])
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov((x - x.mean(0)).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - sums / n) @ vectors / np.sqrt(values)
    of_row = {(r.vec_id, r.component): r for r in got}
    signs = [np.sign(of_row[2, k + 1].whitened * expected[2, k]) for k in range(4)]
    for (i, _, _), own, white in zip(rows, x, expected, strict=True):
        for k in range(4):
            r = of_row[i, k + 1]
            assert (r.n, int(r.deviation)) == (n, int(sum((n * own - sums) ** 2)))
            assert r.whitened == pytest.approx(signs[k] * white[k], abs=1e-7)
            assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
            assert r.identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    rows = [(0, [1e30, 1.0], ""), (1, [-3e9, 2.0], ""), (2, [5.0, 3.0], "")]
    x = [[min(math.floor(64 * c), 1 << 52) + 1_000_000 for c in np.float32(v).tolist()] for _, v, _ in rows]
    sums = [sum(c) for c in zip(*x, strict=True)]
    expected = {i: sum((3 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for i, v in enumerate(x)}
    assert {r.vec_id: int(r.deviation) for r in _whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == expected


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], [(1, None, "")]])
def test_without_variance_there_are_no_components(spark, rows):
    assert _whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
