"""Piece ids and decoded texts against the library on whole texts."""

import os
import random
import time

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from vitrine.llm.piece_tokens import PieceCoder, decode_texts, encode_texts

TEXTS = [
    None, "", " ", "   ", "a", " a  b ", "The end.\nNew line,\ttab \r\n x", "é😀 naïve  Ünïcode…  ", "▁ ▁▁x▁", "<s> </s> <unk> <0x41>",
    "ﬁne ① ½ ｆｕｌｌ", "a\u0000b", "​zero width　", "日本語のテキスト 中文", "aaaaaaaaaaaa" * 300, "ab" * 20_000, "word " * 20_000, "🏽‍♀️" * 50,
]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_random_texts_are_encoded_and_decoded_as_the_library_does(model):
    library, coder, some = SentencePieceProcessor(model_proto=model), PieceCoder(model), random.Random(3)
    letters = ["abcdefghijklmnopqrstuvwxyz   ", "aeinrst  ", "ab", "aAé ñ.,'-\n0123 ", "日本▁ x😀\t"]
    texts = ["".join(some.choices(some.choice(letters), k=some.randrange(60))) for _ in range(20_000)]
    expected = library.encode(texts)
    got = [memoryview(x).cast("i").tolist() for x in coder.encode(texts)]
    assert [t for t, a, b in zip(texts, got, expected, strict=True) if a != b] == []
    assert list(map(coder.decode, expected)) == library.decode(expected)
    mixed = [[some.randrange(400) for _ in range(some.randrange(9))] for _ in range(5_000)]  # also control ids and parts of characters
    assert [(i, coder.decode(i)) for i in mixed] == [(i, library.decode(i)) for i in mixed]


def test_documents(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(4, "a", "again"), (None, "no id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = decode_texts(encode_texts(documents, model), model).collect()
    expected = [(i, ids := library.encode(t or ""), library.decode(ids)) for i, t, _ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_empty_table(spark, model):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_texts(encode_texts(empty, model), model).count() == 0


def test_time_of_new_pairs_grows_with_their_number(model):
    """A worker meets most pairs of neighbouring pieces in its first texts."""
    coder, some = PieceCoder(model), np.random.default_rng(3)
    before, pieces = some.choice(list(coder._ids.values()), (2, 200_000))
    start = time.process_time()
    fits = coder._fits(before, pieces)
    assert time.process_time() - start < 15
    for a, b, fit in list(zip(before.tolist(), pieces.tolist(), fits.tolist(), strict=True))[::100]:
        assert fit == (coder._merge(coder._name(a) + coder._name(b)) == [coder._name(a), coder._name(b)])
