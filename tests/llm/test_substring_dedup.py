"""Repeated passages against a plain search over all windows."""

import random
import re

import pytest

from vitrine.llm.substring_dedup import remove_repeats


def plain(rows, length):
    first, out = {}, {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i in sorted(words):
        w = words[i]
        gone = set()
        for p in range(len(w) - length + 1):
            if first.setdefault(tuple(w[p : p + length]), (i, p)) != (i, p):
                gone.update(range(p, p + length))
        out[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    return out


@pytest.mark.parametrize("length", [20, 8])
def test_matches_a_plain_search(spark, length):
    rng = random.Random(length)
    make = lambda n, words=500: [f"w{rng.randrange(words)}é" for _ in range(n)]
    shared = [make(n) for n in (7, 12, 19, 20, 21, 40, 90)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "same " * 300), (4, "a b " * 90), (9, "x" * 5_000 + " same" * 25)]
    for i in range(10, 160):
        parts = [make(rng.randrange(30)) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            parts.insert(rng.randrange(len(parts)), passage[rng.randrange(3) : len(passage) - rng.randrange(3)])
        rows.append((i, rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p)))
    rows += [(200 + i, rows[20 + i][1]) for i in range(9)] + [(300, " ".join(make(60_000, 40)))]
    expected = plain(rows, length)
    rng.shuffle(rows)
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, bucket string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(documents.repartition(5), length).collect()}
    assert got == expected


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    documents = spark.createDataFrame([(5, text), (5, text), (None, text), (7, "end " + text)], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.n_words, r.n_removed) for r in remove_repeats(documents).collect())
    assert got == [(-1, 30, 30), (5, 30, 0), (5, 30, 0), (7, 31, 30)]
    assert remove_repeats(documents.limit(0)).count() == 0
