"""Versioned tables: history, time travel, restore, diff, upsert and schema evolution."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.plans import products
from vitrine.sources.versioned import HISTORY_SCHEMA, VersionedTable, VersionError

PRODUCTS = "product_id string, product_name string, category string, price decimal(18,2)"


def made_up_products(spark):
    # Made-up products for the test, with a repeated row.
    rows = [("P1", "Mesa", "Casa", Decimal("10.00")), ("P2", "Fone", "Eletrônicos", Decimal("99.90")),
            ("P2", "Fone", "Eletrônicos", Decimal("99.90")), ("P3", "Vaso", None, None)]
    return spark.createDataFrame(rows, PRODUCTS)


def table(spark, work):
    t = VersionedTable(spark, work, "bronze", "products")
    t.replace(made_up_products(spark))
    return t


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_accident_history_and_restore(spark, work):
    t = table(spark, work)
    assert products.zero_price(t, 0) == 1
    assert t.read().schema["price"].dataType.simpleString() == "int"
    assert rows(t.read(0)) == rows(made_up_products(spark))
    assert t.current_version() == 1
    assert t.restore(0) == 2
    restored = t.read()
    assert restored.schema == t.read(0).schema
    assert rows(restored) == rows(made_up_products(spark))
    assert products.diff_versions(t, 0, 2).count() == 0
    hist = [(r.version, r.operation, r.restored_version) for r in t.history().collect()]
    assert hist == [(2, "RESTORE", 0), (1, "CREATE OR REPLACE TABLE", None), (0, "CREATE OR REPLACE TABLE", None)]
    assert rows(spark.table("bronze.products")) == rows(made_up_products(spark))


def test_unknown_version_is_an_error_and_leaves_history(spark, work):
    t = table(spark, work)
    with pytest.raises(VersionError):
        t.restore(7)
    with pytest.raises(VersionError):
        t.read(7)
    assert t.history().count() == 1


def test_two_history_rows_with_one_version_is_an_error(spark, work):
    t = table(spark, work)
    row = spark.read.schema(HISTORY_SCHEMA).parquet(t.history_path)
    row.write.mode("append").parquet(t.history_path)
    t.refresh()
    with pytest.raises(VersionError):
        t.history()


def test_diff_casts_to_common_type_and_counts_multiplicity(spark, work):
    t = table(spark, work)
    products.zero_price(t, 0)
    got = rows(products.diff_versions(t, 0, 1))
    assert ("only_in_0", "P2", "Fone", "Eletrônicos", Decimal("99.90")) in got
    assert sum(1 for r in got if r[0] == "only_in_0" and r[1] == "P2") == 2
    assert sum(1 for r in got if r[0] == "only_in_1") == 4
    assert [tuple(r) for r in products.diff_schema_rows(t, 0, 1).collect()] == [("price", "decimal(18,2)", "int")]


def test_upsert_replaces_matched_keys_and_is_idempotent(spark, work):
    t = table(spark, work)
    source = spark.createDataFrame([("P2", "Fone X", "Eletrônicos", Decimal("89.90")),
                                    ("P9", "Novo", "Casa", Decimal("1.00"))], PRODUCTS)
    once = products.upsert(t.read(), source, ["product_id"])
    twice = products.upsert(once, source, ["product_id"])
    assert rows(once) == rows(twice)
    assert sorted(r.product_id for r in once.collect()) == ["P1", "P2", "P3", "P9"]


def test_upsert_with_duplicate_source_keys_is_an_error(spark, work):
    t = table(spark, work)
    source = spark.createDataFrame([("P2", "a", "c", None), ("P2", "b", "c", None)], PRODUCTS)
    with pytest.raises(ValueError):
        products.upsert(t.read(), source, ["product_id"])
    assert t.current_version() == 0


def test_append_needs_evolve_for_new_columns_and_refuses_type_changes(spark, work):
    t = table(spark, work)
    extra = made_up_products(spark).limit(1).withColumn("brand", F.lit("Marca"))
    with pytest.raises(ValueError):
        t.append(extra)
    assert t.current_version() == 0
    t.append(extra, evolve=True)
    got = t.read()
    assert got.columns[-1] == "brand"
    assert got.where(F.col("brand").isNull()).count() == 4 and got.count() == 5
    with pytest.raises(TypeError):
        t.append(made_up_products(spark).withColumn("price", F.lit(0)))


def test_reading_an_old_version_adds_no_history(spark, work):
    t = table(spark, work)
    products.zero_price(t, 0)
    t.read(0).count()
    assert t.current_version() == 1 and t.history().count() == 2


def test_reopening_a_root_publishes_its_tables(spark, work):
    from vitrine.sources.versioned import open_tables

    t = table(spark, work)
    products.zero_price(t, 0)
    spark.sql("DROP VIEW IF EXISTS bronze.products")
    found = open_tables(spark, work)
    assert [(x.layer, x.name) for x in found] == [("bronze", "products")]
    assert spark.table("bronze.products").schema["price"].dataType.simpleString() == "int"


def test_every_append_takes_as_many_statements(spark, work, monkeypatch):
    table, run, statements, counts = VersionedTable(spark, work, "silver", "appended"), type(spark).sql, [], []
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *args, **kw: statements.append(text) or run(self, text, *args, **kw))
    for n in range(5):
        statements.clear()
        table.append(spark.range(n, n + 1))
        counts.append(len(statements))
    assert len(set(counts)) == 1
    assert [r.id for r in spark.table("silver.appended").orderBy("id").collect()] == list(range(5))
