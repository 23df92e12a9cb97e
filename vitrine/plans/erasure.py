"""Erasure of customers who have been away for long, as privacy rules ask.

Their rows leave every layer: the current tables, all older versions, the
hidden columns and the staged increments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import customer_id
from vitrine.plans.medallion import SILVER_EVENTS_SQL, tables
from vitrine.sources.versioned import VersionedTable


def inactive_customers(silver: DataFrame, days: int = 90) -> DataFrame:
    """Customers whose latest event lies more than `days` (of 24 hours) before the latest event of all.

    Customers without any readable event time are not among them.
    """
    t = F.unix_micros("event_ts")
    newest = silver.select(F.max(t)).scalar()
    latest = silver.groupBy(customer_id("user_id").alias("customer")).agg(F.max(t).alias("_latest"))
    return latest.where(F.col("customer").isNotNull() & (newest - F.col("_latest") > days * 86_400_000_000)).select("customer")


def erase_inactive(spark: SparkSession, root: str, days: int = 90, others: Sequence[VersionedTable] = ()
                   ) -> tuple[DataFrame, list[str]]:
    """Erase inactive customers from the bronze, silver and gold events under `root` and from `others`.

    `others` are further tables with a `user_id`. Silver, which tells who is
    inactive, comes last, so a run that was stopped can be repeated. Returns the
    row counts before and after, and the files of earlier runs that no version
    shows any more and that remain to be deleted (see `VersionedTable.erase`).
    """
    t = tables(spark, root)
    layers = ["bronze", "silver", "gold"]
    before = {layer: t[f"{layer}.events"].read().count() for layer in layers}
    staged = VersionedTable(spark, root, "_staging", "silver_increment")
    # Kept on the executors' disks for the duration of the run only: a stored list would keep the erased ids.
    gone = inactive_customers(t["silver.events"].read(), days).persist(StorageLevel.DISK_ONLY)
    remaining = []
    for table in [t["gold.events"], t["bronze.events"], staged, *others, t["silver.events"]]:
        if table.exists():
            sort = ["event_date"] if "event_date" in table.hidden_schema().names else None
            remaining += [f"{table.path}/{f}" for f in table.erase(gone, "user_id", customer_id, sort)]
    gone.unpersist()
    counts = [(layer, "events", before[layer], t[f"{layer}.events"].read().count()) for layer in layers]
    return spark.createDataFrame(counts, "layer string, table_name string, rows_before bigint, rows_after bigint"), remaining


# The row counts stated in DuckDB SQL over the input tables.
INACTIVE_CUSTOMER_ERASURE_SQL = (
    "WITH silver AS (" + SILVER_EVENTS_SQL + "),\n"
    """gone AS (SELECT lower(trim(user_id, ' ')) AS customer FROM silver WHERE trim(user_id, ' ') <> '' GROUP BY 1
         HAVING max(event_ts) < (SELECT max(event_ts) FROM silver) - INTERVAL 2160 HOURS),
products AS (SELECT product_id FROM product_catalog WHERE product_id <> ''),
layers AS (SELECT 'bronze' AS layer, user_id FROM raw_events
           UNION ALL SELECT 'silver', user_id FROM silver
           UNION ALL SELECT 'gold', user_id FROM silver JOIN products USING (product_id))
SELECT layer, 'events' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE customer IS NULL) AS rows_after
FROM layers LEFT JOIN gone ON lower(trim(user_id, ' ')) = customer GROUP BY layer
"""
)
