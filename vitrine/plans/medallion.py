"""The bronze, silver and gold layers of the click-event lakehouse.

bronze  raw export records as text, duplicates included, and the typed
        product dimension
silver  time parsed to UTC, payload quoting repaired, repeated records
        removed, payload JSON flattened into 13 typed columns
gold    silver joined to products: category and price added; event id,
        time and product id dropped

The functions here are DataFrame -> DataFrame; `store_*` and `rebuild` write
versioned tables so each layer reads the stored previous one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.jsonpayload import is_json_object, parse_payload, payload_columns
from vitrine.functions.calendar import utc_date
from vitrine.functions.text import null_if_empty, repair_payload, repair_payload_unconditionally, trim_spaces
from vitrine.functions.timeparse import parse_event_time
from vitrine.operators.dedup import record_key
from vitrine.operators.joins import join_dimension
from vitrine.schemas import EVENT_COLUMNS, GOLD_COLUMNS, LAYERS, PAYLOAD_FIELDS, PRODUCT_COLUMNS, SILVER_COLUMNS
from vitrine.sources.csvfiles import products_from_text, read_event_exports, read_product_csv
from vitrine.sources.versioned import VersionedTable, create_layers

RECORD_KEY = "record_key"
# Records without a readable time are filed under this date in the key table, so that
# keys compare with plain equality (a null date would never match).
NO_DATE = "1900-01-01"


def key_date(ts):
    """The key table's date of an event time: its UTC date, or NO_DATE when the time is null."""
    return F.coalesce(utc_date(ts), F.lit(NO_DATE).cast("date"))


# --------------------------------------------------------------------------- bronze
def bronze_rows(raw: DataFrame) -> DataFrame:
    """Export records as bronze holds them: five text columns, empty text as null."""
    return raw.select(*[null_if_empty(c).alias(c) for c in EVENT_COLUMNS])


def bronze_products_rows(catalog_text: DataFrame) -> DataFrame:
    """Catalog rows held as text, typed as the product CSV reader types them."""
    return products_from_text(catalog_text.select(*PRODUCT_COLUMNS))


# --------------------------------------------------------------------------- silver
def silver_with_keys(bronze: DataFrame, conditional_repair: bool = True, fields: Sequence[tuple] = PAYLOAD_FIELDS
                     ) -> DataFrame:
    """Silver's columns plus `record_key`, before deduplication.

    `fields` are the payload keys to keep, with column names and types.

    The key is a digest of event id, user, type, parsed time and repaired
    payload: the fields that decide whether two records are repeats. The
    JSON is parsed before the shuffle so only typed columns cross it.
    """
    repair = repair_payload if conditional_repair else repair_payload_unconditionally
    cleaned = bronze.select(
        "event_id", "user_id", "event_type",
        parse_event_time("event_ts").alias("event_ts"),
        repair("payload").alias("_payload"),
    )
    keyed = cleaned.withColumn(
        RECORD_KEY, record_key(cleaned, ["event_id", "user_id", "event_type", "event_ts", "_payload"]))
    parsed = keyed.withColumn("_p", parse_payload("_payload", fields))
    return parsed.select(*SILVER_COLUMNS[:4], *payload_columns("_p", fields), RECORD_KEY)


def distinct_by_key(keyed: DataFrame) -> DataFrame:
    """One row per record key.

    Every column is determined by the key, so a plain distinct over all of
    them keeps the same rows; unlike dropDuplicates on the key alone (which
    becomes first() over text and a sort-based aggregate), it plans as a
    hash aggregate with a map-side partial step.
    """
    return keyed.distinct()


def silver_events(bronze: DataFrame, conditional_repair: bool = True, columns: Sequence[str] | None = None,
                  fields: Sequence[tuple] = PAYLOAD_FIELDS) -> DataFrame:
    """Silver events: one row per distinct record, four record columns and those of the payload `fields`.

    `columns` keeps only some of them. Every column is determined by the
    record key, so deduplicating the key with just those columns gives
    the same rows; unused JSON fields are then never parsed and the shuffle
    carries only what the caller reads.
    """
    cols = list(columns or [*SILVER_COLUMNS[:4], *(name for _, name, _ in fields)])
    keyed = silver_with_keys(bronze, conditional_repair, fields).select(RECORD_KEY, *cols)
    return distinct_by_key(keyed).select(*cols)


# --------------------------------------------------------------------------- gold
def gold_pairs(silver: DataFrame, products: DataFrame, keep: Sequence[str] = (),
               columns: Sequence[str] | None = None, dimension: Sequence[str] = ("category", "price")) -> DataFrame:
    """Silver rows paired with every product row of equal product id (exact text).

    Rows with a null or unknown product id give no pair; a product id listed
    twice gives two pairs. Keeps gold's columns (or `columns`) plus `keep`, with
    the product columns named in `dimension`.
    """
    dim = products.select("product_id", *dimension).where(F.col("product_id").isNotNull())
    joined = join_dimension(silver.where(F.col("product_id").isNotNull()), dim, "product_id")
    return joined.select(*(columns or [*GOLD_COLUMNS[:-2], *dimension]), *keep)


def gold_events(silver: DataFrame, products: DataFrame, dimension: Sequence[str] = ("category", "price")) -> DataFrame:
    """Gold events: user, type, 12 payload columns and the product columns in `dimension`."""
    return gold_pairs(silver, products, dimension=dimension)


# --------------------------------------------------------------------------- single steps
def cleaned_records(bronze: DataFrame) -> DataFrame:
    """Bronze records after time parsing and quote repair, repeats removed, before JSON parsing."""
    cleaned = bronze.select("event_id", "user_id", "event_type", parse_event_time("event_ts").alias("event_ts"),
                            repair_payload("payload").alias("payload"))
    keyed = cleaned.withColumn(RECORD_KEY, record_key(cleaned, cleaned.columns))
    return distinct_by_key(keyed).drop(RECORD_KEY)


def parsed_payloads(raw: DataFrame) -> DataFrame:
    """Every export record's repaired payload parsed into the 13 typed payload columns."""
    parsed = raw.select("file_name", "event_id", parse_payload(repair_payload("payload")).alias("_p"))
    return parsed.select("file_name", "event_id", *payload_columns("_p"))


# --------------------------------------------------------------------------- quarantines
def payload_quarantine(raw: DataFrame) -> DataFrame:
    """Records whose payload is missing ('missing') or not one JSON object after repair ('malformed')."""
    t = trim_spaces("payload")
    reason = (
        F.when(F.col("payload").isNull() | (t == ""), F.lit("missing"))
        .when(~is_json_object(repair_payload("payload")), F.lit("malformed"))
    )
    return raw.select("file_name", "event_id", "payload", reason.alias("reason")).where(F.col("reason").isNotNull())


def event_ts_quarantine(raw: DataFrame) -> DataFrame:
    """Records whose time is missing ('missing') or not an accepted ISO-8601 spelling ('unparseable')."""
    reason = (
        F.when(F.col("event_ts").isNull() | (F.col("event_ts") == ""), F.lit("missing"))
        .when(parse_event_time("event_ts").isNull(), F.lit("unparseable"))
    )
    return raw.select("file_name", "event_id", "event_ts", reason.alias("reason")).where(F.col("reason").isNotNull())


def unconditional_quote_repair(raw: DataFrame) -> DataFrame:
    """Every payload through trim, strip-one-quote-per-end and collapse-doubled-quotes, as written."""
    return raw.select("file_name", "event_id", repair_payload_unconditionally("payload").alias("repaired"))


# --------------------------------------------------------------------------- stored layers
def tables(spark: SparkSession, root: str) -> dict[str, VersionedTable]:
    """The pipeline's versioned tables under `root`."""
    return {
        "bronze.events": VersionedTable(spark, root, "bronze", "events"),
        "bronze.products": VersionedTable(spark, root, "bronze", "products"),
        "silver.events": VersionedTable(spark, root, "silver", "events"),
        "gold.events": VersionedTable(spark, root, "gold", "events"),
        "quarantine.payload": VersionedTable(spark, root, "quarantine", "payload"),
        "quarantine.event_ts": VersionedTable(spark, root, "quarantine", "event_ts"),
    }


KEY_COLUMNS = [RECORD_KEY, "event_date"]


def silver_with_key_columns(bronze: DataFrame) -> DataFrame:
    """Distinct silver rows plus their record key and the key's event date."""
    return distinct_by_key(silver_with_keys(bronze)).withColumn("event_date", key_date("event_ts"))


def store_silver(spark: SparkSession, root: str, bronze: DataFrame, params: dict | None = None) -> DataFrame:
    """Write silver events as a new version and return the stored table.

    Each row's record key and event date are stored with it as hidden
    columns: later increments check new records against them (silver no
    longer holds the repaired payload text), and one pass over bronze writes
    both.
    """
    t = tables(spark, root)
    t["silver.events"].replace(silver_with_key_columns(bronze), params, hidden=KEY_COLUMNS,
                               sort_within=["event_date"])
    return t["silver.events"].read()


def append_new_silver(spark: SparkSession, root: str, bronze_increment: DataFrame, params: dict | None = None,
                      idempotency_key: str | None = None) -> DataFrame | None:
    """Add to silver only the increment's records not already there; return the rows added.

    Repeats inside the increment collapse, and records already stored are
    found by their key among the stored keys of the same event dates. When
    `idempotency_key` names an increment already recorded (a replayed stream
    batch) nothing is written and the rows it added then are returned.
    """
    silver = tables(spark, root)["silver.events"]
    params = dict(params or {})
    if idempotency_key is not None:
        params["increment"] = idempotency_key
        earlier = silver.batches_with_param("increment", idempotency_key)
        if earlier:
            return silver.read(batches=earlier)
    # Stage the increment's distinct records once: its dates steer the key lookup and its rows are written.
    stage = VersionedTable(spark, root, "_staging", "silver_increment")
    stage.replace(silver_with_key_columns(bronze_increment), params)
    candidates = stage.read()
    if silver.exists():
        # Repeats share their event date, so only the stored keys of the increment's dates can match.
        # Silver files are sorted by event date, so Parquet statistics let the filter skip other dates'
        # row groups. The dates are few (bounded by the span of one delivery) and listed on the driver.
        dates = [r.event_date for r in candidates.select("event_date").distinct().collect()]
        known = (silver.read(hidden=True).where(F.col("event_date").isin(dates))
                 .select(*KEY_COLUMNS, F.lit(True).alias("_known")))
        candidates = (
            candidates.join(known, KEY_COLUMNS, "left")
            .where(F.col("_known").isNull()).drop("_known")
        )
        silver.append(candidates, params=params, sort_within=["event_date"])
    else:
        silver.replace(candidates, params, hidden=KEY_COLUMNS, sort_within=["event_date"])
    return silver.read(batches=[silver.last_batch])


def refresh_gold(spark: SparkSession, root: str, bronze_increment: DataFrame, products: DataFrame,
                 params: dict | None = None, increment: str | None = None) -> DataFrame:
    """Bring silver and gold up to date with new bronze records, touching only the new ones.

    A run that stopped between the two tables can be repeated: silver and gold
    both record the increment's id, and each takes it once. Without
    `increment`, the id follows from the records.
    """
    t = tables(spark, root)
    if increment is None:
        content = bronze_increment.agg(F.count("*"), F.sum(F.xxhash64(*bronze_increment.columns).cast("decimal(38,0)"))).first()
        increment = f"{content[0]}-{content[1]}"
    new_silver = append_new_silver(spark, root, bronze_increment, params, idempotency_key=increment)
    if new_silver is not None and not t["gold.events"].batches_with_param("increment", increment):
        t["gold.events"].append(gold_events(new_silver, products), params={**(params or {}), "increment": increment})
    return t["gold.events"].read()


def store_layers(spark: SparkSession, root: str, events: DataFrame, products: DataFrame) -> dict[str, VersionedTable]:
    """Store bronze events and products, then silver and gold, each from the stored tables before it."""
    create_layers(spark, LAYERS)
    t = tables(spark, root)
    t["bronze.events"].replace(events, {"source": "event exports"})
    t["bronze.products"].replace(products, {"source": "product csv"})
    store_silver(spark, root, t["bronze.events"].read(), {"source": "bronze.events"})
    t["gold.events"].replace(gold_events(t["silver.events"].read(), t["bronze.products"].read()),
                             {"source": "silver.events, bronze.products"})
    return t


def rebuild(spark: SparkSession, root: str, event_paths: str | Sequence[str], product_paths: str | Sequence[str],
            recursive: bool = False, multiline: bool = True) -> DataFrame:
    """Rebuild bronze events, bronze products, silver and gold in order.

    Each layer is stored as a new version and the next layer reads the stored
    table, so a failure leaves earlier layers' current versions readable.
    `event_paths` are export files or globs, or with `recursive` a landing
    folder. `multiline` tells whether quoted values may hold line breaks; without
    them, large files are split over tasks. Returns one row per stored table with its row count.
    """
    t = store_layers(spark, root, read_event_exports(spark, event_paths, recursive=recursive, multiline=multiline),
                     read_product_csv(spark, product_paths, multiline))
    counts = [
        t[name].read().select(F.lit(name.split(".")[0]).alias("layer"), F.lit(name.split(".")[1]).alias("table_name"),
                              F.count(F.lit(1)).alias("row_count"))
        for name in ("bronze.events", "bronze.products", "silver.events", "gold.events")
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --------------------------------------------------------------------------- DuckDB statements of the results
# The same layers stated in DuckDB SQL over the input tables, used by the tests
# as an independent statement of what each layer holds.

BRONZE_EVENTS_SQL = r"""
SELECT nullif(event_id, '') AS event_id, nullif(user_id, '') AS user_id, nullif(event_type, '') AS event_type,
       nullif(event_ts, '') AS event_ts, nullif(payload, '') AS payload
FROM raw_events
"""

BRONZE_PRODUCTS_SQL = r"""
SELECT nullif(product_id, '') AS product_id, nullif(product_name, '') AS product_name,
       nullif(category, '') AS category,
       CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(18,2)) END AS price
FROM product_catalog
"""

# Event time: ISO-8601 only, no offset meaning UTC; the result is a UTC timestamp without zone.
EVENT_TIME_SQL = r"""
CASE WHEN regexp_full_match({c}, '(\d{{4}}-\d{{2}}-\d{{2}})(?:[ T](\d{{2}}:\d{{2}})(:\d{{2}}(?:\.\d{{1,9}})?)?(Z|[+-]\d{{2}}:\d{{2}})?)?')
THEN timezone('UTC', TRY_CAST(
  regexp_extract({c}, '^(\d{{4}}-\d{{2}}-\d{{2}})', 1) || 'T'
  || coalesce(nullif(regexp_extract({c}, '^\d{{4}}-\d{{2}}-\d{{2}}[ T](\d{{2}}:\d{{2}})', 1), ''), '00:00')
  || coalesce(nullif(regexp_extract({c}, '^\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}(:\d{{2}}(?:\.\d+)?)', 1), ''), ':00')
  || coalesce(nullif(regexp_extract({c}, '(Z|[+-]\d{{2}}:\d{{2}})$', 1), ''), '+00:00')
  AS TIMESTAMPTZ)) END
"""

REPAIRED_PAYLOAD_SQL = r"""
CASE WHEN length(trim({c}, ' ')) >= 2 AND starts_with(trim({c}, ' '), '"') AND suffix(trim({c}, ' '), '"')
     THEN replace(substr(trim({c}, ' '), 2, length(trim({c}, ' ')) - 2), '""', '"')
     ELSE trim({c}, ' ') END
"""


def _json_text(key: str) -> str:
    return (f"CASE WHEN json_type(p, '$.\"{key}\"') NOT IN ('NULL') "
            f"THEN json_extract_string(p, '$.\"{key}\"') END")


def _json_int(key: str) -> str:
    return (f"CASE WHEN json_type(p, '$.\"{key}\"') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(p, '$.\"{key}\"') AS INTEGER) END")


def _json_money(key: str) -> str:
    return (f"CASE WHEN json_type(p, '$.\"{key}\"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') "
            f"THEN TRY_CAST(json_extract_string(p, '$.\"{key}\"') AS DECIMAL(18,2)) END")


def _payload_select() -> str:
    from pyspark.sql import types as T

    from vitrine.schemas import PAYLOAD_FIELDS

    parts = []
    for key, name, dtype in PAYLOAD_FIELDS:
        if isinstance(dtype, T.IntegerType):
            parts.append(f"{_json_int(key)} AS {name}")
        elif isinstance(dtype, T.DecimalType):
            parts.append(f"{_json_money(key)} AS {name}")
        else:
            parts.append(f"{_json_text(key)} AS {name}")
    return ",\n       ".join(parts)


SILVER_EVENTS_SQL = (
    "WITH b AS (" + BRONZE_EVENTS_SQL + "),\n"
    "c AS (SELECT DISTINCT event_id, user_id, event_type, " + EVENT_TIME_SQL.format(c="event_ts") + " AS event_ts, "
    + REPAIRED_PAYLOAD_SQL.format(c="payload") + " AS payload FROM b),\n"
    "j AS (SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS p FROM c)\n"
    "SELECT event_id, user_id, event_type, event_ts,\n       " + _payload_select() + "\nFROM j"
)

GOLD_EVENTS_SQL = (
    "WITH s AS (" + SILVER_EVENTS_SQL + "), pr AS (" + BRONZE_PRODUCTS_SQL + ")\n"
    "SELECT s.user_id, s.event_type, s.device, s.os, s.traffic_source, s.age, s.gender, s.monthly_income_k, s.region,\n"
    "       s.click_seconds, s.support_chats, s.active_coupons, s.nps_score, s.days_since_last_visit,\n"
    "       pr.category, pr.price\n"
    "FROM s JOIN pr ON s.product_id = pr.product_id"
)

# Silver-product pairs keeping the event time (gold before its projection).
PURCHASE_PAIRS_SQL = (
    "WITH s AS (" + SILVER_EVENTS_SQL + "), pr AS (" + BRONZE_PRODUCTS_SQL + ")\n"
    "SELECT s.*, pr.category, pr.price FROM s JOIN pr ON s.product_id = pr.product_id"
)

UNCONDITIONAL_QUOTE_REPAIR_SQL = r"""
SELECT file_name, event_id,
       replace(regexp_replace(trim(payload, ' '), '^"|"$', '', 'g'), '""', '"') AS repaired
FROM raw_events
"""

PAYLOAD_QUARANTINE_SQL = (
    "SELECT file_name, event_id, payload, CASE WHEN payload IS NULL OR trim(payload, ' ') = '' THEN 'missing' "
    "ELSE 'malformed' END AS reason FROM (SELECT *, " + REPAIRED_PAYLOAD_SQL.format(c="payload") + " AS r FROM raw_events) "
    "WHERE payload IS NULL OR trim(payload, ' ') = '' OR NOT (CASE WHEN json_valid(r) THEN json_type(r) = 'OBJECT' ELSE false END)"
)

EVENT_TS_QUARANTINE_SQL = (
    "SELECT file_name, event_id, event_ts, CASE WHEN event_ts IS NULL OR event_ts = '' THEN 'missing' "
    "ELSE 'unparseable' END AS reason FROM raw_events WHERE event_ts IS NULL OR event_ts = '' OR ("
    + EVENT_TIME_SQL.format(c="event_ts") + ") IS NULL"
)

MEDALLION_REBUILD_SQL = (
    "SELECT 'bronze' AS layer, 'events' AS table_name, count(*) AS row_count FROM raw_events UNION ALL "
    "SELECT 'bronze', 'products', count(*) FROM product_catalog UNION ALL "
    "SELECT 'silver', 'events', count(*) FROM (" + SILVER_EVENTS_SQL + ") UNION ALL "
    "SELECT 'gold', 'events', count(*) FROM (" + GOLD_EVENTS_SQL + ")"
)

INCREMENTAL_BRONZE_INGEST_SQL = (
    "SELECT nullif(event_id, '') AS event_id, nullif(user_id, '') AS user_id, nullif(event_type, '') AS event_type, "
    "nullif(event_ts, '') AS event_ts, nullif(payload, '') AS payload, file_name FROM raw_events"
)

CLEANED_RECORDS_SQL = (
    "WITH b AS (" + BRONZE_EVENTS_SQL + ")\n"
    "SELECT DISTINCT event_id, user_id, event_type, " + EVENT_TIME_SQL.format(c="event_ts") + " AS event_ts, "
    + REPAIRED_PAYLOAD_SQL.format(c="payload") + " AS payload FROM b"
)

CAST_TIMESTAMP_SQL = ("SELECT file_name, event_id, event_ts, " + EVENT_TIME_SQL.format(c="event_ts")
                      + " AS event_time FROM raw_events")

TRIM_TEXT_SQL = "SELECT file_name, event_id, trim(payload, ' ') AS trimmed FROM raw_events"

STRIP_OUTER_QUOTES_SQL = "SELECT file_name, event_id, regexp_replace(payload, '^\"|\"$', '', 'g') AS stripped FROM raw_events"

COLLAPSE_DOUBLED_QUOTES_SQL = "SELECT file_name, event_id, replace(payload, '\"\"', '\"') AS collapsed FROM raw_events"

PARSED_PAYLOADS_SQL = (
    "WITH j AS (SELECT file_name, event_id, CASE WHEN json_valid(r) THEN CASE WHEN json_type(r) = 'OBJECT' THEN r END END"
    " AS p FROM (SELECT *, " + REPAIRED_PAYLOAD_SQL.format(c="payload") + " AS r FROM raw_events))\n"
    "SELECT file_name, event_id,\n       " + _payload_select() + "\nFROM j"
)
