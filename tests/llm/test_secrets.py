"""Secrets against Python's regular expressions; all credentials here are made up for the test."""

import re

from vitrine.llm.secrets import find_secrets, secret_report

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
KEY = "AKIA" + "ABCDEFGH12345678"
OWN = "Zq7fK2mX9vB4nT1sL8wR"
TEXTS = [
    None,
    "",
    f"é😀 password=hunter22 and {KEY} TOKEN : 'abc' api_key=\"x.y/z+12=\"",
    f"secret:token:abcdefgh {'deadbeef' * 4} AKIA123 AKIAAKIA{'B' * 16}",
    f"mark \u0001 here {OWN} passwd=short1 {'0a' * 12}x",
    f"copied {'Ab1' * 8} " + "long " * 30_000 + "token=lastone99",
    f"copied {'Ab1' * 8}",
]


def expected(text):
    text, spans = text or "", []
    spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_spans_match_plain_patterns(spark):
    rows = [(i, t, f"owner{i}" if i else None, "clash") for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows + rows[2:3], "doc_id long, text string, source string, hash string")
    report = secret_report(find_secrets(documents))
    assert report.count() == len(rows) + 1
    for r in report.collect():
        base = [":".join(map(str, s)) for s in expected(TEXTS[r.doc_id])]
        spans = r.spans.split(",") if r.spans else []
        assert [s for s in spans if not s.startswith("live")] == base
        assert (r.n_assign + r.n_access + r.n_hex) == len(base)
    live = {r.doc_id: r.n_live for r in report.collect()}
    assert live[4] == 1  # one owner has it
    assert live[5] == live[6] == 0  # two owners share it
    assert find_secrets(documents.limit(0)).count() == 0
