"""The word model against plain counts, and the pair filter against exact ones."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import language_model
from vitrine.llm.language_model import PairFilter, score_texts


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("share", [10_000_000, 40_000])
def test_word_scores_are_exact_and_pairs_help(spark, monkeypatch, share):
    monkeypatch.setattr(language_model, "SHARE_BYTES", share)
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 5_000)
    rng = random.Random(1)
    following = {w: rng.sample(range(40), 3) for w in range(40)}
    rows = [(0, None), (1, ""), (2, "ÉTÉ été Word word"), (3, "same " * 30_000), (3, "again"), (None, "w1 w2")]
    for i in range(10, 300):
        w, out = rng.randrange(40), []
        for _ in range(rng.randrange(60)):
            w = rng.choice(following[w])
            out.append(f"W{w}" if rng.random() < 0.9 else f"rare{rng.randrange(10**6)}")
        rows.append((i, "\t".join(out)))
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, row string")
    got = score_texts(documents, F.col("doc_id") % 5 != 0).collect()
    counts = Counter(t for i, x in rows if i is not None and i % 5 for t in tokens(x))
    total = counts.total() + len(counts) + 1
    expected = sorted(
        (i or -1, len(t), sum(counts[w] > 0 for w in t), counts.total(), round(sum(math.log10((counts[w] + 1) / total) for w in t), 6))
        for i, t in ((i, tokens(x)) for i, x in rows)
    )
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    held_out = [r for r in got if r.doc_id and r.doc_id >= 10 and r.doc_id % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in got)


def test_filter_tells_powers_of_two():
    rng = np.random.default_rng(0)
    pairs = np.unique(rng.integers(0, 1 << 48, 40_000, dtype=np.uint64))
    stored, others = pairs[::2], pairs[1::2]
    counts = rng.integers(3, 4_000, len(stored))
    made = PairFilter(stored, counts, 3)
    expected = np.log2(counts / 3).astype(int) + 1
    found = made.powers(stored)
    assert (found >= expected).all()
    assert (found == expected).mean() > 0.98
    assert (made.powers(others) == 0).mean() > 0.98


def gain_of_pairs(spark, texts):
    """What pairs add to the log10 probability of a token in texts that are not learnt from."""
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r for r in score_texts(documents, F.col("doc_id") % 5 != 0).collect() if r.doc_id % 5 == 0]
    return sum(r.score - r.base_score for r in got) / sum(r.n_tokens for r in got)


def test_rare_pairs_are_stored_whatever_the_size(spark, monkeypatch):
    """Each pair occurs about ten times; for a corpus of many shares that is rare, for a small one frequent."""
    rng = random.Random(2)
    following = {w: rng.sample(range(1_500), 2) for w in range(1_500)}
    texts = []
    for _ in range(600):
        w, out = rng.randrange(1_500), []
        for _ in range(50):
            w = rng.choice(following[w])
            out.append(f"w{w}")
        texts.append(" ".join(out))
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 30_000)
    frequent = gain_of_pairs(spark, texts)
    monkeypatch.setattr(language_model, "SHARE_BYTES", 2_000)
    rare = gain_of_pairs(spark, texts)
    assert frequent > 1
    assert rare == pytest.approx(frequent, rel=0.1)


def test_pairs_of_single_texts_get_no_weight(spark):
    """Words in random order: pairs are known only from the text that holds them and must not make others unlikely."""
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(2_000)}" for _ in range(60)) for _ in range(500)]
    assert gain_of_pairs(spark, texts) > -0.01


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score_texts(documents, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert score_texts(documents.limit(0), F.lit(True)).count() == 0
