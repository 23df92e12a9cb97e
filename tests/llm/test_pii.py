"""Personal data against plain patterns; all names and numbers here are made up for the test."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.llm.pii import KINDS, find_personal_data, pattern_spans, personal_data_report


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return out + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="aZ9041 .-@+()_é\n", max_size=60))
def test_patterns_match_plain_ones(text):
    assert pattern_spans(text) == plain(text)


def test_report_keeps_base_spans_and_finds_repeats(spark):
    rng = random.Random(2)
    number = lambda: f"({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = [(i, f"please call me at +1 {number()} or write to u{i}@mail.example.com about item {i} today") for i in range(300)]
    phone = number()
    rows += [(900, None), (901, ""), (902, "é😀 4242424242424242 1.2.3.4, 1.2.3.999"), (903, "1" * 100_000 + " x" * 50_000 + "@" * 1_000)]
    rows += [(904, f"call +1 {phone} now and again at {phone} please"), (904, "nothing here")]
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, base string")
    report = personal_data_report(find_personal_data(documents)).collect()
    assert len(report) == len(rows)
    texts = sorted((i, ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in plain(t or "") if i != 903)) for i, t in rows)
    for (i, base), r in zip(texts, sorted(report, key=lambda r: (r.doc_id, r.spans)), strict=True):
        assert r.doc_id == i
        assert set(base.split(",")) <= set(r.spans.split(","))
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == (len(base.split(",")) if base else 0)
    assert max(r.n_added for r in report if r.doc_id == 904) >= 1
    assert find_personal_data(documents.limit(0)).count() == 0
