"""Near-equal embeddings against all pairs."""

import numpy as np
import pytest

from tests.llm.test_near_dedup import joined
from vitrine.llm import embedding_dedup
from vitrine.llm.embedding_dedup import near_embeddings


@pytest.mark.parametrize("size", [5_000, 40])
def test_links_match_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(embedding_dedup, "BALL_VECTORS", size)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 8))
    vectors = [base[rng.integers(40)] * rng.uniform(0.5, 3) + rng.normal(size=8) * rng.choice([0, 0.05, 0.2]) for _ in range(500)]
    rows = [(i, [float(np.float32(x)) for x in v], int(rng.integers(3))) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * 8, 1), (903, [float("nan")] + [1.0] * 7, 1), (904, [None] * 8, 1), (905, rows[0][1], None)]
    rows += [(906, [1.0, 2.0], 1), (907, [2.0, 4.0], 1), (908, [1e-30] * 8, 1), (909, [1e30] * 8, 1), (910, rows[0][1], rows[0][2])]
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, unit string")

    units = {}
    for i, v, label in rows:
        v = np.array([np.nan if x is None else x for x in v or []], np.float32).astype(float)
        if label is not None and len(v) and np.isfinite(v).all() and np.abs(v).max() > 0:
            units[i] = label, v / np.linalg.norm(v)
    links = [(i, j) for i, (a, u) in units.items() for j, (b, v) in units.items() if i < j and a == b and len(u) == len(v) and u @ v >= 0.98]
    parts = joined({r[0] for r in rows}, links)
    count = {i: sum(i in e for e in links) for i in parts}
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_embeddings(documents).collect()}
    assert got == {i: (count[i], parts[i]) for i in parts}


def test_empty_table(spark):
    assert near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_spread_vectors_stay_in_one_ball():
    """Vectors without near neighbours would get a ball each, and more pairs of balls than one product costs."""
    units = np.random.default_rng(3).normal(size=(2_000, 64))
    units /= np.linalg.norm(units, axis=1)[:, None]
    away = embedding_dedup._distances(units[:1], units)[0]
    assert not embedding_dedup._Ball(units, np.arange(2_000), away, 2.0).children
