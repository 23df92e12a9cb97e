"""Column functions on small made-up values, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions import (
    is_json_object,
    parse_decimal,
    parse_event_time,
    parse_payload,
    payload_columns,
    repair_payload,
    repair_payload_unconditionally,
    strip_outer_quotes,
    trim_spaces,
)
from vitrine.functions.text import normalize_label


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


@pytest.mark.parametrize("tz", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_event_time_is_utc_whatever_the_session_zone(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        values = ["2024-03-01 10:00:00", "2024-03-01 10:00:00.123456", "2024-03-01T10:00:00Z",
                  "2024-03-01T10:00:00.161Z", "2024-03-01T10:00:00-03:00", "2024-03-01", "2024-03-01 10:00",
                  "01/03/2024 10:00", "2024-13-45 10:00:00", "", None, " 2024-03-01 10:00:00"]
        got = one_col(spark, values).select(F.unix_micros(parse_event_time("s")).alias("u")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = int(dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    want = [base, base + 123456, base, base + 161000, base + 3 * 3600 * 1_000_000, base - 10 * 3600 * 1_000_000,
            base, None, None, None, None, None]
    assert [r.u for r in got] == want


def test_trim_removes_spaces_only(spark):
    got = one_col(spark, ["  a  ", "\ta\n", " \tb "]).select(trim_spaces("s").alias("t")).collect()
    assert [r.t for r in got] == ["a", "\ta\n", "\tb"]


def test_repair_keeps_clean_json_with_empty_string(spark):
    wrapped = '"{""id"":""p1"",""g"":"""",""n"":2}"'
    clean = '{"id":"p1","g":"","n":2}'
    rows = one_col(spark, [wrapped, clean, "  " + wrapped + " ", None, '"', '""']).select(
        repair_payload("s").alias("c"), repair_payload_unconditionally("s").alias("u")).collect()
    assert rows[0].c == clean and rows[0].u == clean
    assert rows[1].c == clean
    assert rows[1].u == '{"id":"p1","g":","n":2}'  # the unconditional rule damages clean JSON
    assert rows[2].c == clean
    assert rows[3].c is None and rows[3].u is None
    assert rows[4].c == '"' and rows[4].u == ""
    assert rows[5].c == "" and rows[5].u == ""


def test_strip_outer_quotes_each_end_on_its_own(spark):
    got = one_col(spark, ['"abc"', '"abc', 'abc"', 'abc"\n', '""x""']).select(strip_outer_quotes("s").alias("t")).collect()
    assert [r.t for r in got] == ["abc", "abc", "abc", 'abc"\n', '"x"']


def test_payload_parsing_is_permissive(spark):
    values = [
        '{"id_produto":"p1","idade":"3","renda_mensal_estimada_k":"2.5"}',
        '{"id_produto":7,"idade":3.0,"renda_mensal_estimada_k":1.005}',
        '{"id_produto":"x","idade":3000000000}',
        '{"ID_PRODUTO":"x","z":1}',
        '{"id_produto":"x","idade":5',
        "[1, 2, 3]",
        "null",
        "",
        None,
    ]
    rows = one_col(spark, values).select(parse_payload("s").alias("p"), is_json_object("s").alias("o")).select(
        *payload_columns("p"), "o").select("product_id", "age", "monthly_income_k", "o").collect()
    assert tuple(rows[0]) == ("p1", None, Decimal("2.50"), True)
    assert tuple(rows[1]) == ("7", None, Decimal("1.01"), True)
    assert tuple(rows[2]) == ("x", None, None, True)
    assert tuple(rows[3]) == (None, None, None, True)
    for r in rows[4:]:
        assert (r.product_id, r.age, r.monthly_income_k) == (None, None, None)
        assert not r.o


def test_decimal_numerals_are_strict(spark):
    got = one_col(spark, ["1.005", "199.995", "12,5", "abc", "", None, "-3", "+4.5", " 1.0", "1e3"]).select(
        parse_decimal("s").alias("d")).collect()
    assert [r.d for r in got] == [Decimal("1.01"), Decimal("200.00"), None, None, None, None, Decimal("-3.00"),
                                  Decimal("4.50"), None, None]


def test_normalized_labels_ignore_case_space_and_accent_form(spark):
    composed = "Eletrônicos"
    decomposed = "Eletrônicos"
    got = one_col(spark, [composed, " " + decomposed.upper() + " ", decomposed.lower(), None]).select(
        normalize_label("s").alias("n")).collect()
    assert [r.n for r in got] == ["eletrônicos"] * 3 + [None]


def test_quoting_then_repairing_returns_the_original(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = st.text(alphabet=st.sampled_from(list('{}":,ab 1é\\t;')), max_size=30)

    @settings(max_examples=25, deadline=None)
    @given(st.lists(texts, min_size=1, max_size=20))
    def check(values):
        # Made-up payload texts: wrapped in quotes with inner quotes doubled, as the tracker writes them.
        wrapped = ['"' + v.replace('"', '""') + '"' for v in values]
        got = one_col(spark, wrapped).select(repair_payload("s").alias("r")).collect()
        assert [r.r for r in got] == values

    check()
