"""Erasure reaches every version and every stored file, and leaves other rows alone."""

import glob
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vitrine.functions.text import customer_id
from vitrine.plans import erasure, medallion
from vitrine.sources import versioned

EVENTS = "event_id string, user_id string, event_type string, event_ts string, payload string"
PAYLOAD = '{"id_produto": "P1", "origem_trafego": "busca"}'

# Made-up records: "old" left in January, "edge" was seen exactly 90 days before the newest event.
RECORDS = [
    ("1", "Old", "visualizar_produto", "2024-01-01 10:00:00", PAYLOAD),
    ("2", " old ", "visualizar_produto", None, PAYLOAD),
    ("3", "edge", "visualizar_produto", "2024-03-02 00:00:00", PAYLOAD),
    ("4", "new", "finalizar_compra", "2024-05-31 00:00:00", PAYLOAD),
    ("4", "new", "finalizar_compra", "2024-05-31 00:00:00", PAYLOAD),
    ("5", None, "visualizar_produto", "2024-01-01 00:00:00", PAYLOAD),
    ("6", "untimed", "visualizar_produto", "01/01/2024 10:00", PAYLOAD),
    ("7", "  ", "visualizar_produto", "2024-01-01 00:00:00", None),
]


def stored_users(root):
    return Counter((u or "").strip().lower() for f in glob.glob(f"{root}/**/_batch=*/**/*.parquet", recursive=True)
                   if "/products/" not in f for u in pq.ParquetFile(f).read(["user_id"])["user_id"].to_pylist())


def layers(spark, root, records=RECORDS):
    products = spark.createDataFrame([("P1", "Mesa", "Casa", None)], "product_id string, product_name string, category string, price decimal(18,2)")
    return medallion.store_layers(spark, root, spark.createDataFrame(records, EVENTS).repartition(4, "event_id"), products)


def test_no_version_or_file_keeps_an_erased_customer(spark, work):
    t = layers(spark, work)
    increment = spark.createDataFrame([("8", "OLD", "visualizar_produto", "2024-01-02 10:00:00", PAYLOAD),
                                       ("9", "new", "visualizar_produto", "2024-05-30 10:00:00", PAYLOAD)], EVENTS)
    medallion.append_new_silver(spark, work, increment, idempotency_key="second")
    t["bronze.events"].append(increment)
    t["bronze.events"].restore(0)
    t = medallion.tables(spark, work)
    first = [r for r in t["bronze.events"].read(1).collect() if customer(r) != "old"]
    assert stored_users(work)["old"] > 0
    report, remaining = erasure.erase_inactive(spark, work)
    assert sorted(map(tuple, report.collect())) == [("bronze", "events", 8, 6), ("gold", "events", 6, 4), ("silver", "events", 9, 6)]
    assert remaining == []
    left = stored_users(work)
    assert left["old"] == 0 and left["edge"] and left["untimed"] and left["new"]
    # older versions stay readable and keep all other rows
    t = medallion.tables(spark, work)
    assert Counter(t["bronze.events"].read(1).collect()) == Counter(first)
    assert t["bronze.events"].read(0).count() == 6
    assert spark.table("bronze.events").count() == 6 and spark.table("silver.events").count() == 6
    assert [r.operation for r in t["bronze.events"].history().collect()] == ["ERASE", "RESTORE", "WRITE", "CREATE OR REPLACE TABLE"]
    # a replayed increment is still known
    assert medallion.append_new_silver(spark, work, increment, idempotency_key="second").count() == 1
    versions = t["bronze.events"].current_version()
    report, _ = erasure.erase_inactive(spark, work)
    assert all(r.rows_before == r.rows_after for r in report.collect())
    assert medallion.tables(spark, work)["bronze.events"].current_version() == versions


def customer(row):
    return (row.user_id or "").strip().lower()


def test_files_without_erased_rows_are_kept(spark, work):
    t = versioned.VersionedTable(spark, work, "bronze", "events")
    t.replace(spark.range(8).select(F.col("id").cast("string").alias("user_id"), "id").repartitionByRange(4, "id"))
    files = set(glob.glob(f"{t.path}/g=*/*/*.parquet"))
    t.erase(spark.createDataFrame([("0",)], "customer string"), "user_id", customer_id)
    assert len(files & set(glob.glob(f"{t.path}/g=*/*/*.parquet"))) == 3
    assert sorted(r.id for r in t.read().collect()) == sorted(r.id for r in spark.table("bronze.events").collect()) == list(range(1, 8))


def test_files_of_earlier_runs_leave_all_versions_and_are_named(spark, work, monkeypatch):
    t = versioned.VersionedTable(spark, work, "bronze", "events")
    t.replace(spark.createDataFrame([("a", 1), ("b", 2)], "user_id string, n int").coalesce(1))
    monkeypatch.setattr(versioned, "_written_here", set())
    gone = spark.createDataFrame([("a",)], "customer string")
    named = t.erase(gone, "user_id", customer_id)
    assert len(named) == 1 and glob.glob(f"{t.path}/{named[0]}")
    assert [r.user_id for v in (0, 1) for r in t.read(v).collect()] == ["b", "b"]
    assert t.erase(gone, "user_id", customer_id) == named and t.current_version() == 1


def test_empty_tables(spark, work):
    layers(spark, work, [])
    report, remaining = erasure.erase_inactive(spark, work)
    assert {tuple(r)[2:] for r in report.collect()} == {(0, 0)} and remaining == []
