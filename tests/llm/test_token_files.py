"""Token files against the tokenizer on whole texts, and access to single sequences."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vitrine.llm.token_files import Encoder, read_token_documents, write_token_files

TEXTS = [
    None, "", " ", "a", " a  b ", "The end.\nNew line, it's  done! \n x", "tab\tand\r\nreturn \x0b \x1c odd\x1c x", "é😀 naïve  Ünïcode…  ", "don't 'll 've",
    "1,000.5 kg (x) [y] -- ... ?!", "word, word. word; Word? wörd! ñ.", "a b   c \u0085 d", "no. 5. '. \". x'", "long " * 50_000, "y" * 3_000,
    "x <|endoftext|> y", "\n\nfirst\n second\n", "²₂. ½, Ⅷ; 5.", "combining é. á, x",
]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_remembered_words_give_the_ids_of_whole_texts(tokenizer_json):
    whole = Tokenizer.from_str(tokenizer_json)
    texts = [t or "" for t in TEXTS]
    expected = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u2").tolist() for x in Encoder(tokenizer_json)(texts)] == expected


def test_files_hold_every_document_in_order(spark, tokenizer_json, work):
    rows = [(i * 3 % 97, t, "clash") for i, t in enumerate(TEXTS * 3)] + [(None, "no id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, file string")
    write_token_files(documents, f"{work}/tokens", tokenizer_json, length=64)
    got = read_token_documents(spark, f"{work}/tokens").orderBy("start").collect()
    whole, start = Tokenizer.from_str(tokenizer_json), 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    assert len(got) == len(rows)
    for r, (doc_id, text, _) in zip(got, ordered, strict=True):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)

    stored = 0
    for name in os.listdir(f"{work}/tokens"):
        if name.endswith(".arrow"):
            table = pa.ipc.open_file(pa.memory_map(f"{work}/tokens/{name}")).read_all()
            assert table.schema.field("ids").type.list_size == 64
            stored += sum(sum(m) for m in table.column("mask").to_pylist())
    assert stored == start


def test_empty_table(spark, tokenizer_json, work):
    empty = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(empty, f"{work}/none", tokenizer_json)
    assert read_token_documents(spark, f"{work}/none").count() == 0
