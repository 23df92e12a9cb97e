"""Near duplicates against a plain comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from vitrine.llm import near_dedup
from vitrine.llm.components import connected_components
from vitrine.llm.near_dedup import drop_near_duplicates, near_duplicates, signatures


def joined(nodes, links):
    name = {n: n for n in nodes}
    while True:
        before = dict(name)
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
        if name == before:
            return name


def bag(text):
    w = (text or "").split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def plain(rows):
    bags = {i: bag(t) for i, t in rows}
    alike = lambda a, b: (a & b).total() >= 0.8 * (a | b).total() > 0
    return joined(bags, [(i, j) for i in bags for j in bags if i < j and alike(bags[i], bags[j])])


def test_signature_agreement_is_weighted_jaccard():
    rng = np.random.default_rng(1)
    weights = rng.integers(0, 9, (2, 60))
    text, shingle = np.nonzero(weights)
    got = signatures(text, shingle.astype(np.uint64) * np.uint64(977), weights[text, shingle], 2, 4_000)
    expected = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert np.mean(got[0] == got[1]) == pytest.approx(expected, abs=0.03)


@pytest.mark.parametrize("block", [1_000, 7])
def test_classes_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block)
    rng = random.Random(3)
    make = lambda n: [f"w{rng.randrange(3_000)}" for _ in range(n)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one two"), (4, "one two"), (5, "two one"), (6, "la " * 50), (7, "la " * 52), (8, "la " * 90)]
    for base in range(12):
        words = make(rng.randrange(60, 300))
        for _ in range(rng.randrange(1, 9) if base else 60):
            rows.append((100 + len(rows), " ".join(words)))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "edit"
    rng.shuffle(rows)
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, copy string")
    got = {r.doc_id: r.class_id for r in near_duplicates(documents).collect()}
    assert got == plain(rows)


def test_one_of_each_class_stays(spark):
    text = "a b c d e f g h i j k"
    rows = [(1, text, 5), (1, text, 5), (2, text, 6), (None, text, 7), (3, "other words are here today", 8)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n int")
    left = drop_near_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(r.n for r in left.collect()) == [5, 7, 8]
    assert near_duplicates(documents.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(0, 300) if i % 50] + [(1_000, 1_000 + i) for i in range(1, 200)] + [(7, 7), (None, 3)]
    links += [(rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200)) for _ in range(120)]
    known = [(a, b) for a, b in links if a is not None and a != b]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == joined({x for e in known for x in e}, known)
