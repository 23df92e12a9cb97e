"""Medallion rules and plan shapes over the smallest test tables and made-up rows."""

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import medallion

BRONZE = "event_id string, user_id string, event_type string, event_ts string, payload string"


def test_silver_keeps_conflicting_ids_and_collapses_time_spellings(spark):
    # Made-up bronze records for the test.
    p1 = '"{""id_produto"":""P1"",""idade"":30}"'
    p2 = '{"id_produto":"P1","idade":31}'
    rows = [
        ("e1", "U1", "view", "2024-03-01 10:00:00", p1),
        ("e1", "U1", "view", "2024-03-01T10:00:00Z", p1),            # same instant, other spelling
        ("e1", "U1", "view", "2024-03-01T07:00:00-03:00", "  " + p1),  # same instant, padded payload
        ("e1", "U1", "view", "2024-03-01 10:00:00", p2),             # same id, changed payload
        ("e1", "u1", "view", "2024-03-01 10:00:00", p1),             # case differs
    ]
    silver = medallion.silver_events(spark.createDataFrame(rows, BRONZE))
    got = sorted((r.user_id, r.age) for r in silver.collect())
    assert got == [("U1", 30), ("U1", 31), ("u1", 30)]


def test_duplicating_bronze_leaves_silver_unchanged(spark, small):
    bronze = jobs.bronze(spark, small)
    once = medallion.silver_events(bronze)
    twice = medallion.silver_events(bronze.unionAll(bronze))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_gold_drops_unmatched_and_repeats_duplicated_products(spark):
    silver = spark.createDataFrame(
        [("U1", "view", "P1"), ("U2", "view", None), ("U3", "view", "P9"), ("U4", "view", "P2")],
        "user_id string, event_type string, product_id string")
    for c in medallion.SILVER_COLUMNS:
        if c not in silver.columns:
            silver = silver.withColumn(c, F.lit(None).cast("string"))
    prods = spark.createDataFrame([("P1", "n", "A", None), ("P1", "n", "B", None), ("P2", "n", "C", None)],
                                  "product_id string, product_name string, category string, price decimal(18,2)")
    got = sorted((r.user_id, r.category) for r in medallion.gold_events(silver, prods).collect())
    assert got == [("U1", "A"), ("U1", "B"), ("U4", "C")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_has_one_shuffle_and_no_python(spark, small):
    df = medallion.silver_events(jobs.bronze(spark, small).coalesce(2))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" in plan


def test_gold_plan_broadcasts_the_small_dimension(spark, small):
    df = jobs.gold(spark, small)
    df.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in _plan(df)


def test_scan_reads_only_needed_columns(spark, small):
    df = jobs.daily_event_counts(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<event_id:string,user_id:string,event_type:string,event_ts:string,payload:string>" in text


@pytest.mark.parametrize("name", ["silver_events", "gold_events"])
def test_stored_layers_are_published_to_sql(spark, small, name):
    jobs.__dict__[name](spark, small)
    layer = name.split("_")[0]
    assert spark.table(f"{layer}.events").count() > 0


def test_event_time_quarantine_reasons(spark):
    raw = spark.createDataFrame(
        [("f", "e1", None), ("f", "e2", ""), ("f", "e3", "01/03/2024 10:00"), ("f", "e4", "2024-03-01T10:00:00Z")],
        "file_name string, event_id string, event_ts string")
    got = sorted((r.event_id, r.reason) for r in medallion.event_ts_quarantine(raw).collect())
    assert got == [("e1", "missing"), ("e2", "missing"), ("e3", "unparseable")]


def test_only_whole_json_objects_and_plain_numerals_are_read(spark):
    # Made-up broken payloads, times and prices for the test.
    good = '{"id_produto":"P1","renda_mensal_estimada_k":"2.5"}'
    bad = [good + " junk", good + good, good + "]", good + "}", good + "],[{}", good + ',"k":1', good + ",{}", "1," + good, "{'id_produto':'P1'}", "[" + good + "]", "null", good[:-1]]
    rows = [("e", "U1", "view", "2024-03-01\n", text) for text in [good, '{"renda_mensal_estimada_k":"2,5"}', *bad]]
    parsed = medallion.parsed_payloads(spark.createDataFrame(rows, BRONZE).withColumn("file_name", F.col("payload")))
    got = {r.file_name: (r.product_id, r.monthly_income_k) for r in parsed.collect()}
    assert got.pop(good)[0] == "P1"
    assert set(got.values()) == {(None, None)}
    silver = medallion.silver_events(spark.createDataFrame(rows[:1], BRONZE)).first()
    assert (silver.event_ts, str(silver.monthly_income_k)) == (None, "2.50")
    catalog = spark.createDataFrame([("P1", "n", "c", "10.5\n")], "product_id string, product_name string, category string, price string")
    assert medallion.bronze_products_rows(catalog).first().price is None


def test_only_the_payload_fields_read_are_parsed(spark):
    # Made-up records for the test: "value" is a key of the payload too, with an object in it.
    rows = [("e1", "U1", "view", None, '{"value":{"a":[1]},"id_produto":"P1","regiao":"Sul"}'), ("e2", "U1", "view", None, "{}")]
    found = medallion.silver_events(spark.createDataFrame(rows, BRONZE), columns=["event_id", "product_id"])
    assert {tuple(r) for r in found.collect()} == {("e1", "P1"), ("e2", None)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "StructField(id_produto" in plan and "StructField(regiao" not in plan and "regiao,StringType" not in plan


def test_interrupted_gold_refresh_can_be_repeated(spark, work, monkeypatch):
    # Made-up records for the test.
    record = lambda i: (f"e{i}", "U1", "view", "2024-03-01 10:00:00", '{"id_produto":"P1"}')
    first, second = (spark.createDataFrame([record(i) for i in ids], BRONZE) for ids in (range(5), range(3, 9)))
    products = spark.createDataFrame([("P1", "n", "c", None)], "product_id string, product_name string, category string, price decimal(18,2)")
    medallion.store_silver(spark, work, first)
    gold = medallion.tables(spark, work)["gold.events"]
    gold.replace(medallion.gold_events(medallion.silver_events(first), products))
    with monkeypatch.context() as broken:
        broken.setattr(medallion, "gold_events", None)  # silver is written by then
        with pytest.raises(TypeError):
            medallion.refresh_gold(spark, work, second, products)
    for _ in range(2):
        assert medallion.refresh_gold(spark, work, second, products).count() == 9


def test_chosen_payload_fields_and_dimension_columns(spark):
    # Made-up record for the test.
    from pyspark.sql import types as T

    rows = [("e1", "U1", "view", None, '{"id_produto":"P1","ip_cliente":"10.0.0.1"}')]
    fields = [*medallion.PAYLOAD_FIELDS, ("ip_cliente", "client_ip", T.StringType())]
    silver = medallion.silver_events(spark.createDataFrame(rows, BRONZE), fields=fields)
    assert silver.first().client_ip == "10.0.0.1"
    products = spark.createDataFrame([("P1", "Lamp", "c", None)], "product_id string, product_name string, category string, price decimal(18,2)")
    gold = medallion.gold_events(silver, products, dimension=["product_name", "category"])
    assert gold.columns[-2:] == ["product_name", "category"] and gold.first().product_name == "Lamp"
