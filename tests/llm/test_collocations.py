"""Collocations against counts of all phrases in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from vitrine.llm import collocations as module
from vitrine.llm.collocations import _score, collocations


def brute_force(rows, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        inside = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        found = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize(("held", "most"), [(24 << 20, 2000), (2_000, 15)])
def test_phrases_match_brute_force(spark, monkeypatch, held, most):
    monkeypatch.setattr(module, "COUNTED_BYTES", held)
    some = random.Random(8)
    words = ["New", "york", "CITY", "é", "Éa", "a", "b", "a", " x", "😀", "of the", "new york city"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]
    rows = [("".join(w + some.choice(gaps) for w in some.choices(words, k=some.randrange(40))), some.choice(["en", "pt", None, "und"])) for _ in range(400)]
    rows += [(None, "en"), ("", "en"), ("...", "xx"), ("lone", "yy"), ("go " * 30_000, "zz")] + [("the same row again", "en")] * 12
    documents = spark.createDataFrame([(i, t, g, "clash") for i, (t, g) in enumerate(rows)], "doc_id long, text string, lang string, phrase string")
    assert sorted(map(tuple, collocations(documents.repartition(4), most=most).collect())) == brute_force(rows, most)


def test_scores_of_very_large_counts_are_exact(spark):
    some = random.Random(1)
    rows = [(a, a + some.randrange(10**12), a + some.randrange(10**12)) for a in (some.randrange(10**13, 10**14) for _ in range(200))]
    got = spark.createDataFrame(rows, "a long, l long, r long").coalesce(1)
    got = got.select("a", "l", "r", _score(got.a, got.l, got.r).alias("score")).collect()
    assert [r.score for r in got] == [10**6 * r.a * r.a // (r.l * r.r) for r in got]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_counts_are_sent_in_small_batches(spark, monkeypatch):
    """Spark holds each batch outside its heap, in every task at once."""
    monkeypatch.setattr(module, "SENT_ROWS", 100)
    sizes = []

    class Texts:
        def mapInArrow(self, count, schema):
            batch = pa.record_batch({"lang": ["en"], "text": [" ".join(f"w{i}" for i in range(1_000))]})
            sizes.extend(b.num_rows for b in count(iter([batch])))
            return spark.createDataFrame([], schema)

    module._counted(Texts())
    assert max(sizes) == 100 and sum(sizes) == 1 + 1_000 + 999


def test_few_phrases_are_text_at_a_time(monkeypatch):
    """A task holds its counts as numbers, which take less memory."""
    monkeypatch.setattr(module, "SENT_ROWS", 100)
    made = []
    join = module.pc.binary_join_element_wise
    monkeypatch.setattr(module.pc, "binary_join_element_wise", lambda *parts: made.append(len(parts[0])) or join(*parts))
    words = pa.array([f"w{i}" for i in range(1_000)])
    counts = list(module._count("en", [(np.zeros(1_000, int), words)], None))
    assert sum(b.num_rows for b in counts) == 1 + 1_000 + 999 and max(made) == 100
