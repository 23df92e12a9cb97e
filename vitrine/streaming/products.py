"""Stream of product change files applied to the products table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.plans.products import latest_change_per_product, upsert
from vitrine.schemas import PRODUCT_COLUMNS
from vitrine.sources.versioned import MERGE, VersionedTable

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("brand", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])


def apply_changes(products: VersionedTable, applied: VersionedTable, changes: DataFrame, params: dict) -> None:
    """Upsert the newest change per product, but only where it is newer than the change already applied.

    `applied` holds, per product, the (changed_at, change_id) of the change
    in force, so replays and out-of-order arrivals have no effect.
    """
    newest = latest_change_per_product(changes)
    if applied.exists():
        known = applied.read().select("product_id", F.col("changed_at").alias("_at"), F.col("change_id").alias("_id"))
        newer = newest.join(known, "product_id", "left").where(
            F.col("_at").isNull()
            | (F.col("changed_at") > F.col("_at"))
            | ((F.col("changed_at") == F.col("_at")) & (F.col("change_id") > F.col("_id")))
        ).drop("_at", "_id")
    else:
        newer = newest
    staged = VersionedTable(products.spark, products.path.rsplit("/", 2)[0], "_staging", "product_changes")
    staged.replace(newer, params)
    newer = staged.read()
    products.replace(upsert(products.read(), newer.select(*PRODUCT_COLUMNS), ["product_id"]), params, operation=MERGE)
    marks = newer.select("product_id", "changed_at", "change_id")
    if applied.exists():
        applied.replace(upsert(applied.read(), marks, ["product_id"]), params, operation=MERGE)
    else:
        applied.replace(marks, params)


def start_product_upsert(spark: SparkSession, source: str, products: VersionedTable, checkpoint: str,
                         name: str = "product_upsert", max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Apply Parquet change files arriving under `source` to `products`, one version per batch."""
    applied = VersionedTable(spark, products.path.rsplit("/", 2)[0], products.layer, f"{products.name}_applied_changes")
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = reader.parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        key = f"{name}:{batch_id}"
        if key in applied.last_params("batch"):
            return
        apply_changes(products, applied, batch, {"batch": key})

    writer = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
