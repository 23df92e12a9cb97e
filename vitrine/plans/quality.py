"""Data-quality reports: per-delivery checks, catalog rule breaks and silent row changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.jsonpayload import is_json_object
from vitrine.functions.text import normalize_label, null_if_empty, repair_payload, trim_spaces
from vitrine.functions.timeparse import parse_event_time, parse_file_hour
from vitrine.operators.dedup import record_key
from vitrine.operators.joins import join_dimension
from vitrine.plans.medallion import BRONZE_PRODUCTS_SQL, EVENT_TIME_SQL, REPAIRED_PAYLOAD_SQL, SILVER_EVENTS_SQL
from vitrine.schemas import EVENT_COLUMNS


def file_quality_report(raw: DataFrame) -> DataFrame:
    """Per export file: records, repeated records, unreadable times, unusable payloads, distinct users.

    Records are first reduced to one row per (file, record digest), carrying
    their multiplicity and flags, so the per-file step sees distinct records only.
    """
    ts_missing = F.col("event_ts").isNull() | (F.col("event_ts") == "")
    bad_ts_flag = ts_missing | parse_event_time("event_ts").isNull()
    flagged = raw.select(
        "file_name", "user_id",
        record_key(raw, EVENT_COLUMNS).alias("_key"),
        bad_ts_flag.cast("int").alias("_bad_ts"),
        _bad_payload_flag().cast("int").alias("_bad_payload"),
    )
    per_record = flagged.groupBy("file_name", "_key").agg(
        F.count(F.lit(1)).alias("_n"), F.first("user_id").alias("user_id"),
        F.first("_bad_ts").alias("_bad_ts"), F.first("_bad_payload").alias("_bad_payload"),
    )
    return per_record.groupBy("file_name").agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.col("_n") * F.col("_bad_ts")).alias("bad_ts"),
        F.sum(F.col("_n") * F.col("_bad_payload")).alias("bad_payload"),
        F.countDistinct("user_id").alias("distinct_users"),
    )


def _bad_payload_flag():
    missing = F.col("payload").isNull() | (trim_spaces("payload") == "")
    return missing | ~is_json_object(repair_payload("payload"))


def product_catalog_issues(catalog_text: DataFrame) -> DataFrame:
    """Product ids breaking the catalog's rules: 'duplicate_id', 'bad_price', 'no_category'."""
    rows = catalog_text.select(
        "product_id",
        typed_price_is_null(catalog_text).alias("_bad_price"),
        (F.col("category").isNull() | (trim_spaces("category") == "")).alias("_no_category"),
    )
    per_id = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("_bad_price").cast("int")).alias("_bad_price"),
        F.max(F.col("_no_category").cast("int")).alias("_no_category"),
    )
    issues = F.filter(
        F.array(
            F.when(F.col("rows") > 1, F.lit("duplicate_id")),
            F.when(F.col("_bad_price") == 1, F.lit("bad_price")),
            F.when(F.col("_no_category") == 1, F.lit("no_category")),
        ),
        lambda x: x.isNotNull(),
    )
    return per_id.select("product_id", F.explode(issues).alias("issue"), "rows")


def typed_price_is_null(catalog_text: DataFrame):
    """True where the product reader would read the price as null."""
    from vitrine.functions.numbers import parse_decimal

    price = F.when(F.col("price") != "", F.col("price"))
    return parse_decimal(price, 18, 2).isNull()


def gold_join_losses(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Rows gold silently changes: 'no_product', 'unknown_product' and 'extra_rows'."""
    multiplicity = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_m"))
    joined = join_dimension(silver.select("product_id"), multiplicity, "product_id", "left")
    agg = joined.agg(
        F.count(F.when(F.col("product_id").isNull(), 1)).alias("no_product"),
        F.count(F.when(F.col("product_id").isNotNull() & F.col("_m").isNull(), 1)).alias("unknown_product"),
        F.coalesce(F.sum(F.col("_m") - 1), F.lit(0)).alias("extra_rows"),
    )
    return agg.select(F.explode(F.array(
        F.struct(F.lit("no_product").alias("reason"), F.col("no_product").cast("long").alias("rows")),
        F.struct(F.lit("unknown_product").alias("reason"), F.col("unknown_product").cast("long").alias("rows")),
        F.struct(F.lit("extra_rows").alias("reason"), F.col("extra_rows").cast("long").alias("rows")),
    )).alias("r")).select("r.reason", "r.rows")


def conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Event ids held by more than one silver row, with the number of files that delivered them.

    Silver keeps one row per record key, so the silver rows of an event id
    are its distinct record keys; one pass over the export records, with no
    JSON parsing, counts both those and the files.
    """
    cleaned = raw.select(
        "file_name", null_if_empty("event_id").alias("event_id"), null_if_empty("user_id").alias("user_id"),
        null_if_empty("event_type").alias("event_type"), parse_event_time(null_if_empty("event_ts")).alias("event_ts"),
        repair_payload(null_if_empty("payload")).alias("_payload"),
    )
    keyed = cleaned.select("event_id", "file_name", record_key(
        cleaned, ["event_id", "user_id", "event_type", "event_ts", "_payload"]).alias("_key"))
    return (
        keyed.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.countDistinct("_key").alias("versions"), F.countDistinct("file_name").alias("files"))
        .where(F.col("versions") > 1)
    )


def late_event_report(raw: DataFrame) -> DataFrame:
    """Per export file: records, records timed before the hour the file covers, and the latest lateness in hours."""
    file_hour = parse_file_hour("file_name")
    ts = parse_event_time("event_ts")
    rows = raw.select("file_name", file_hour.alias("file_hour"), ts.alias("_ts"))
    late_us = F.unix_micros("file_hour") - F.unix_micros("_ts")
    is_late = F.col("_ts").isNotNull() & (F.col("_ts") < F.col("file_hour"))
    return rows.groupBy("file_name", "file_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_late, 1)).alias("late_rows"),
        F.max(F.when(is_late, late_us / 3.6e9)).alias("max_late_hours"),
    )


def category_variants(catalog_text: DataFrame) -> DataFrame:
    """Raw spellings per normalized category (trimmed, NFC, lower-cased) and their row count."""
    rows = catalog_text.where(F.col("category").isNotNull())
    return rows.groupBy(normalize_label("category").alias("normalized_category")).agg(
        F.countDistinct("category").alias("variants"), F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------------------- DuckDB statements of the results
_BAD_TS = "(event_ts IS NULL OR event_ts = '' OR (" + EVENT_TIME_SQL.format(c="event_ts") + ") IS NULL)"
_REPAIRED = REPAIRED_PAYLOAD_SQL.format(c="payload")
_BAD_PAYLOAD = ("(payload IS NULL OR trim(payload, ' ') = '' OR NOT (CASE WHEN json_valid(" + _REPAIRED
                + ") THEN json_type(" + _REPAIRED + ") = 'OBJECT' ELSE false END))")

FILE_QUALITY_REPORT_SQL = (
    "SELECT file_name, count(*) AS rows, "
    "count(*) - count(DISTINCT {'a': event_id, 'b': user_id, 'c': event_type, 'd': event_ts, 'e': payload}) "
    "AS repeated_rows, count(*) FILTER (WHERE " + _BAD_TS + ") AS bad_ts, count(*) FILTER (WHERE " + _BAD_PAYLOAD
    + ") AS bad_payload, count(DISTINCT user_id) AS distinct_users FROM raw_events GROUP BY file_name"
)

PRODUCT_CATALOG_ISSUES_SQL = r"""
WITH r AS (
  SELECT product_id,
         CASE WHEN regexp_full_match(nullif(price, ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(price AS DECIMAL(18,2)) END IS NULL AS bad_price,
         category IS NULL OR trim(category, ' ') = '' AS no_category
  FROM product_catalog),
p AS (SELECT product_id, count(*) AS rows, bool_or(bad_price) AS bad_price, bool_or(no_category) AS no_category
      FROM r GROUP BY product_id)
SELECT product_id, 'duplicate_id' AS issue, rows FROM p WHERE rows > 1
UNION ALL SELECT product_id, 'bad_price', rows FROM p WHERE bad_price
UNION ALL SELECT product_id, 'no_category', rows FROM p WHERE no_category
"""

GOLD_JOIN_LOSSES_SQL = (
    "WITH s AS (" + SILVER_EVENTS_SQL + "), pr AS (" + BRONZE_PRODUCTS_SQL + "),\n"
    "m AS (SELECT product_id, count(*) AS m FROM pr WHERE product_id IS NOT NULL GROUP BY product_id),\n"
    "j AS (SELECT s.product_id, m.m FROM s LEFT JOIN m ON s.product_id = m.product_id)\n"
    "SELECT 'no_product' AS reason, count(*) FILTER (WHERE product_id IS NULL) AS rows FROM j\n"
    "UNION ALL SELECT 'unknown_product', count(*) FILTER (WHERE product_id IS NOT NULL AND m IS NULL) FROM j\n"
    "UNION ALL SELECT 'extra_rows', CAST(coalesce(sum(m - 1), 0) AS BIGINT) FROM j"
)

CONFLICTING_DUPLICATES_SQL = (
    "WITH s AS (" + SILVER_EVENTS_SQL + "),\n"
    "v AS (SELECT event_id, count(*) AS versions FROM s WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)\n"
    "SELECT v.event_id, v.versions, (SELECT count(DISTINCT file_name) FROM raw_events r WHERE r.event_id = v.event_id)"
    " AS files FROM v"
)

LATE_EVENT_REPORT_SQL = (
    "WITH r AS (SELECT file_name, "
    r"CAST(strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2}/events_\d{2})\.csv$', 1), '%Y-%m-%d/events_%H')"
    " AS TIMESTAMP) AS file_hour, " + EVENT_TIME_SQL.format(c="event_ts") + " AS ts FROM raw_events)\n"
    "SELECT file_name, file_hour, count(*) AS rows, count(*) FILTER (WHERE ts < file_hour) AS late_rows,\n"
    "max((epoch_us(file_hour) - epoch_us(ts)) / 3.6e9) FILTER (WHERE ts < file_hour) AS max_late_hours\n"
    "FROM r GROUP BY file_name, file_hour"
)

CATEGORY_VARIANTS_SQL = """
SELECT lower(nfc_normalize(trim(category, ' '))) AS normalized_category, count(DISTINCT category) AS variants,
       count(*) AS rows
FROM product_catalog WHERE category IS NOT NULL GROUP BY 1
"""
