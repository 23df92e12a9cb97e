"""The product dimension over time: versions, accidents and recovery, upserts, change feeds.

Functions take a `VersionedTable` holding products; the change-feed
functions take the feed as a DataFrame (`change_id`, `product_id`,
`product_name`, `category`, `price`, `brand`, `changed_at`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.asof import asof_join
from vitrine.plans.medallion import BRONZE_PRODUCTS_SQL, SILVER_EVENTS_SQL
from vitrine.schemas import PRODUCT_COLUMNS
from vitrine.sources.versioned import MERGE, VersionedTable, diff_schema


def zero_price(table: VersionedTable, source_version: int | None = None) -> int:
    """Replace the table with a query over itself that sets price to the integer 0.

    Reproduces the accidental overwrite: price becomes an int column.
    """
    src = table.read(source_version)
    cols = [F.lit(0).alias(c) if c == "price" else F.col(c) for c in src.columns]
    return table.replace(src.select(*cols), {"query": "price = 0"})


def diff_versions(table: VersionedTable, a: int, b: int) -> DataFrame:
    """Rows that differ between versions a and b, as multisets, after casting to common types.

    A row held k times in one version and j times in the other gives |k - j|
    rows marked `only_in_<a>` or `only_in_<b>`; nulls compare equal.
    """
    left, right = table.read(a), table.read(b)
    common = _common_schema(left, right)
    la = left.select(*[_cast_or_null(left, n, t) for n, t in common])
    rb = right.select(*[_cast_or_null(right, n, t) for n, t in common])
    only_a = la.exceptAll(rb).select(F.lit(f"only_in_{a}").alias("side"), "*")
    only_b = rb.exceptAll(la).select(F.lit(f"only_in_{b}").alias("side"), "*")
    return only_a.unionByName(only_b)


def _common_schema(a: DataFrame, b: DataFrame):
    from pyspark.sql import types as T

    ta, tb = dict((f.name, f.dataType) for f in a.schema.fields), dict((f.name, f.dataType) for f in b.schema.fields)
    names = [f.name for f in a.schema.fields] + [f.name for f in b.schema.fields if f.name not in ta]
    out = []
    for n in names:
        x, y = ta.get(n), tb.get(n)
        if x is None or y is None or x == y:
            out.append((n, x or y))
        elif isinstance(x, T.DecimalType) or isinstance(y, T.DecimalType):
            out.append((n, _wider_decimal(x, y)))
        elif isinstance(x, T.NumericType) and isinstance(y, T.NumericType):
            out.append((n, T.DoubleType()))
        else:
            out.append((n, T.StringType()))
    return out


def _wider_decimal(x, y):
    from pyspark.sql import types as T

    def as_dec(t):
        if isinstance(t, T.DecimalType):
            return t.precision, t.scale
        return {T.ByteType: (3, 0), T.ShortType: (5, 0), T.IntegerType: (10, 0), T.LongType: (20, 0)}.get(type(t), (38, 18))

    (p1, s1), (p2, s2) = as_dec(x), as_dec(y)
    scale = max(s1, s2)
    return T.DecimalType(min(38, max(p1 - s1, p2 - s2) + scale), scale)


def _cast_or_null(df: DataFrame, name: str, dtype):
    if name in df.columns:
        return F.col(name).cast(dtype).alias(name)
    return F.lit(None).cast(dtype).alias(name)


def diff_schema_rows(table: VersionedTable, a: int, b: int) -> DataFrame:
    """Columns whose type differs between two versions, or that exist in only one."""
    rows = diff_schema(table.schema(a), table.schema(b))
    return table.spark.createDataFrame(rows, f"col_name string, type_{a} string, type_{b} string")


def latest_change_per_product(changes: DataFrame) -> DataFrame:
    """One row per product: its change with the latest `changed_at`, ties by greatest `change_id`.

    A max over a struct combines partially per task, so a product changed
    very often needs no sort of its changes.
    """
    newest = F.max(F.struct("changed_at", "change_id", "product_name", "category", "price", "brand")).alias("_c")
    return changes.groupBy("product_id").agg(newest).select(
        "product_id", "_c.product_name", "_c.category", "_c.price", "_c.brand", "_c.changed_at", "_c.change_id")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `target` whose keys match no source row, plus every source row.

    A matched source row replaces all target rows with its key. Two source
    rows with one key are an error; null keys never match.
    """
    keys = list(keys)
    dup = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    if dup.limit(1).count() > 0:
        raise ValueError(f"source has more than one row for some key {keys}")
    source_keys = source.select(*keys).where(F.col(keys[0]).isNotNull())
    kept = target.join(source_keys, keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_changes(table: VersionedTable, changes: DataFrame) -> int:
    """Upsert the newest change of each product into the products table as a new version."""
    source = latest_change_per_product(changes).select(*PRODUCT_COLUMNS)
    merged = upsert(table.read(), source, ["product_id"])
    return table.replace(merged, {"source": "product changes"}, operation=MERGE)


def change_validity(changes: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Validity intervals of product changes: from `changed_at` to the next change of the product.

    Copies of one change (same `change_id`) count once; the last change per
    product is current and open-ended. Changes are ordered within (product,
    day) partitions, and the last change of a day takes its end from the
    first change of the product's next day with changes, found over a
    per-(product, day) summary; so even a product with a very long change
    log is spread over many tasks.
    """
    distinct = changes.distinct().withColumn(
        "_b", F.floor(F.unix_micros("changed_at") / (bucket_seconds * 1_000_000)))
    in_bucket = Window.partitionBy("product_id", "_b").orderBy("changed_at", "change_id")
    rows = distinct.withColumn("_next", F.lead("changed_at").over(in_bucket))
    firsts = distinct.groupBy("product_id", "_b").agg(F.min("changed_at").alias("_first"))
    across = Window.partitionBy("product_id").orderBy("_b")
    firsts = firsts.select("product_id", "_b", F.lead("_first").over(across).alias("_next_bucket"))
    valid_to = F.coalesce(F.col("_next"), F.col("_next_bucket"))
    return rows.join(firsts, ["product_id", "_b"]).select(
        "change_id", "product_id", "product_name", "category", "price", "brand",
        F.col("changed_at").alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
    )


def product_price_drift(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Per catalog row whose product has changes: catalog price, the newest change's price and
    the relative difference (null when either price is null or the catalog price is zero).
    """
    newest = latest_change_per_product(changes).select(
        "product_id", F.col("price").alias("latest_price"), F.col("changed_at").alias("latest_changed_at"))
    joined = catalog.select("product_id", F.col("price").alias("catalog_price")).join(newest, "product_id")
    rel = F.when(F.col("catalog_price") != 0,
                 (F.col("latest_price") - F.col("catalog_price")).cast("double") / F.col("catalog_price").cast("double"))
    return joined.select("product_id", "catalog_price", "latest_price", "latest_changed_at", rel.alias("relative_change"))


def price_at_event_time(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Each event (with product and time) plus the price in force then, from the change feed.

    The price is that of the latest change at or before the event (ties by
    greatest change id); null when no change precedes the event.
    """
    left = events.where(F.col("product_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "event_id", "product_id", "event_ts")
    right = changes.select("product_id", "changed_at", "change_id", "price").distinct()
    joined = asof_join(left, right, "product_id", "event_ts", "changed_at", "change_id", ["price"], match_col="_m")
    return joined.select("event_id", "product_id", "event_ts", F.col("_m.price").alias("price"),
                         F.col("_m.changed_at").alias("changed_at"))


# --------------------------------------------------------------------------- DuckDB statements of the results
ZERO_PRICE_ACCIDENT_SQL = (
    "SELECT product_id, product_name, category, CAST(0 AS INTEGER) AS price FROM (" + BRONZE_PRODUCTS_SQL + ")"
)

READ_VERSION_SQL = BRONZE_PRODUCTS_SQL

RESTORE_VERSION_SQL = BRONZE_PRODUCTS_SQL

DIFF_VERSIONS_SQL = (
    "WITH v0 AS (" + BRONZE_PRODUCTS_SQL + "),\n"
    "v1 AS (SELECT product_id, product_name, category, CAST(0 AS DECIMAL(18,2)) AS price FROM v0)\n"
    "SELECT 'only_in_0' AS side, * FROM (SELECT * FROM v0 EXCEPT ALL SELECT * FROM v1)\n"
    "UNION ALL SELECT 'only_in_1', * FROM (SELECT * FROM v1 EXCEPT ALL SELECT * FROM v0)"
)

# Changes with the instant as a UTC timestamp without zone, copies of one change removed.
_CHANGES = ("SELECT DISTINCT change_id, product_id, product_name, category, price, brand, "
            "timezone('UTC', changed_at) AS changed_at FROM product_changes")

MERGE_UPSERT_SQL = (
    "WITH t AS (" + BRONZE_PRODUCTS_SQL + "), c AS (" + _CHANGES + "),\n"
    "s AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1)\n"
    "SELECT * FROM t WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM s)\n"
    "UNION ALL SELECT product_id, product_name, category, price FROM s"
)

APPEND_EVOLVE_SCHEMA_SQL = (
    "SELECT *, CAST(NULL AS VARCHAR) AS brand FROM (" + BRONZE_PRODUCTS_SQL + ")\n"
    "UNION ALL SELECT product_id, product_name, category, price, brand FROM product_changes"
)

PRODUCT_CHANGE_HISTORY_SQL = (
    "WITH c AS (" + _CHANGES + ")\n"
    "SELECT change_id, product_id, product_name, category, price, brand, changed_at AS valid_from,\n"
    "       lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current\n"
    "FROM c WINDOW w AS (PARTITION BY product_id ORDER BY changed_at, change_id)"
)

PRICE_AT_EVENT_TIME_SQL = (
    "WITH s AS (SELECT row_number() OVER () AS rid, event_id, product_id, event_ts FROM (" + SILVER_EVENTS_SQL + ")\n"
    "           WHERE product_id IS NOT NULL AND event_ts IS NOT NULL), c AS (" + _CHANGES + ")\n"
    "SELECT s.event_id, s.product_id, s.event_ts, c.price, c.changed_at\n"
    "FROM s LEFT JOIN c ON c.product_id = s.product_id AND c.changed_at <= s.event_ts\n"
    "QUALIFY row_number() OVER (PARTITION BY s.rid ORDER BY c.changed_at DESC NULLS LAST, c.change_id DESC) = 1"
)

TABLE_HISTORY_SQL = """
SELECT * FROM (VALUES (CAST(0 AS BIGINT), 'CREATE OR REPLACE TABLE', CAST(NULL AS BIGINT)),
                      (1, 'CREATE OR REPLACE TABLE', NULL),
                      (2, 'RESTORE', 0)) AS t(version, operation, restored_version)
"""

DESCRIBE_TABLE_SQL = """
SELECT * FROM (VALUES ('product_id', 'string'), ('product_name', 'string'), ('category', 'string'),
                      ('price', 'int')) AS t(col_name, data_type)
"""

DIFF_SCHEMA_SQL = "SELECT 'price' AS col_name, 'decimal(18,2)' AS type_0, 'int' AS type_1"

PRODUCT_PRICE_DRIFT_SQL = (
    "WITH t AS (" + BRONZE_PRODUCTS_SQL + "), c AS (" + _CHANGES + "),\n"
    "s AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1)\n"
    "SELECT t.product_id, t.price AS catalog_price, s.price AS latest_price, s.changed_at AS latest_changed_at,\n"
    "       CASE WHEN t.price <> 0 THEN CAST(s.price - t.price AS DOUBLE) / CAST(t.price AS DOUBLE) END AS relative_change\n"
    "FROM t JOIN s ON t.product_id = s.product_id"
)
