"""Business reports over silver and gold events.

Every report is one declarative plan: grouped aggregations combine partially
on each task before the shuffle, so a hot key (the shared guest account, the
best-selling products) adds rows to a task's hash table, not to one task's
input. Event kinds compare on the type trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.calendar import iso_weekday, utc_date, utc_hour, week_start
from vitrine.functions.text import event_kind
from vitrine.operators.quantiles import approx_quantiles, exact_quantiles
from vitrine.operators.sessions import find_sessions
from vitrine.plans.medallion import GOLD_EVENTS_SQL, PURCHASE_PAIRS_SQL, SILVER_EVENTS_SQL
from vitrine.schemas import CART, PURCHASE, VIEW
from vitrine.session import checkpoint_dir


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _rate(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def _is(kind: str) -> Column:
    return event_kind("event_type") == kind


def category_purchase_revenue(gold: DataFrame) -> DataFrame:
    """Purchases and revenue per category (null category its own group)."""
    return (
        gold.where(_is(PURCHASE))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))
    )


def funnel_by_category(gold: DataFrame) -> DataFrame:
    """Views, carts and purchases per category, with cart and purchase rates relative to views."""
    agg = gold.groupBy("category").agg(
        _count_if(_is(VIEW)).alias("views"), _count_if(_is(CART)).alias("carts"), _count_if(_is(PURCHASE)).alias("purchases")
    )
    return agg.select("category", "views", "carts", "purchases",
                      _rate("carts", "views").alias("cart_rate"), _rate("purchases", "views").alias("purchase_rate"))


def user_activity_summary(silver: DataFrame) -> DataFrame:
    """Per user: event counts by kind, first and last activity and distinct products touched."""
    return (
        silver.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            _count_if(_is(VIEW)).alias("views"),
            _count_if(_is(CART)).alias("carts"),
            _count_if(_is(PURCHASE)).alias("purchases"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.countDistinct("product_id").alias("distinct_products"),
        )
    )


def daily_event_counts(silver: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day and event kind."""
    return (
        silver.where(F.col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("event_date"), event_kind("event_type").alias("event_type"))
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))
    )


def hourly_traffic_by_source(silver: DataFrame) -> DataFrame:
    """Events and purchases per UTC hour of day and traffic source."""
    return (
        silver.where(F.col("event_ts").isNotNull())
        .groupBy(utc_hour("event_ts").alias("hour_of_day"), "traffic_source")
        .agg(F.count(F.lit(1)).alias("events"), _count_if(_is(PURCHASE)).alias("purchases"))
    )


def device_os_mix(silver: DataFrame) -> DataFrame:
    """Share of events per device and operating system pair."""
    agg = silver.groupBy("device", "os").agg(F.count(F.lit(1)).alias("events"))
    # The total is a scalar subquery over the same aggregate; Spark reuses its shuffle, so silver is read once.
    total = agg.select(F.sum("events")).scalar()
    return agg.select("device", "os", "events", (F.col("events") / total).alias("share"))


def region_revenue(gold: DataFrame) -> DataFrame:
    """Purchases, revenue and mean estimated income per region."""
    return gold.groupBy("region").agg(
        _count_if(_is(PURCHASE)).alias("purchases"),
        F.sum(F.when(_is(PURCHASE), F.col("price"))).alias("revenue"),
        F.avg(F.col("monthly_income_k").cast("double")).alias("avg_income_k"),
    )


def _top(counts: DataFrame, key: str, value: str, n: int) -> DataFrame:
    # orderBy + limit plans as a per-task top-n merged once; the rank is numbered on those n rows.
    top = counts.orderBy(F.desc(value), F.asc(key)).limit(n)
    w = Window.orderBy(F.desc(value), F.asc(key))
    return top.select(F.row_number().over(w).alias("rank"), key, value)


def top_products_by_views(silver: DataFrame, n: int = 10) -> DataFrame:
    """The n most viewed products, ties by product id."""
    counts = (
        silver.where(F.col("product_id").isNotNull() & _is(VIEW))
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    )
    return _top(counts, "product_id", "views", n)


def top_users_by_purchases(silver: DataFrame, n: int = 20) -> DataFrame:
    """The n users with the most purchases, ties by user id."""
    counts = (
        silver.where(F.col("user_id").isNotNull() & _is(PURCHASE))
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"))
    )
    return _top(counts, "user_id", "purchases", n)


def _sessions(silver: DataFrame) -> DataFrame:
    """Sessions with their purchases and the traffic source of their first events."""
    rows = silver.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    return find_sessions(rows, counts={"purchases": _is(PURCHASE)}, first_values=["traffic_source"])


def sessionize_users(silver: DataFrame) -> DataFrame:
    """Sessions per user: a gap of more than 30 minutes starts a new one."""
    return _sessions(silver).select("user_id", "session_start", "session_end", "events", "purchases")


def session_conversion_by_source(silver: DataFrame) -> DataFrame:
    """Share of sessions with a purchase, by the traffic source of the session's first events."""
    agg = _sessions(silver).groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("sessions"), _count_if(F.col("purchases") > 0).alias("converted"))
    return agg.select("traffic_source", "sessions", "converted", (F.col("converted") / F.col("sessions")).alias("conversion"))


def cart_abandonment(silver: DataFrame, window_hours: int = 24) -> DataFrame:
    """Per UTC day of cart: carts, those not followed by a purchase of the same product
    by the same user within `window_hours` (both ends included), and the rate.

    Instead of pairing carts with purchases, carts and purchases of one
    (user, product) are merged in time order and each cart looks up the
    earliest purchase at or after it with a running minimum. Rows are cut
    into (user, product, day) partitions; each purchase is also copied into
    the previous day, which is all a cart's window can reach.
    """
    if window_hours > 24:
        raise ValueError("window_hours must be at most 24")
    day_us = 86400 * 1_000_000
    t = F.unix_micros("event_ts")
    events = silver.where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_ts").isNotNull() & (_is(CART) | _is(PURCHASE))
    ).select("user_id", "product_id", t.alias("_t"), _is(PURCHASE).cast("int").alias("_p"), F.floor(t / day_us).alias("_own"))
    days = F.when(F.col("_p") == 1, F.array(F.col("_own"), F.col("_own") - 1)).otherwise(F.array("_own"))
    placed = events.select("user_id", "product_id", "_t", "_p", F.explode(days).alias("_day"))
    # Newest first; at equal times purchases come before carts so a same-instant purchase counts.
    w = (Window.partitionBy("user_id", "product_id", "_day").orderBy(F.desc("_t"), F.desc("_p"))
         .rowsBetween(Window.unboundedPreceding, 0))
    marked = placed.withColumn("_next_buy", F.min(F.when(F.col("_p") == 1, F.col("_t"))).over(w))
    cart_rows = marked.where(F.col("_p") == 0).select(
        F.date_from_unix_date(F.col("_day").cast("int")).alias("cart_date"),
        (F.col("_next_buy").isNull() | (F.col("_next_buy") - F.col("_t") > window_hours * 3600 * 1_000_000)).alias("_abandoned"),
    )
    agg = cart_rows.groupBy("cart_date").agg(F.count(F.lit(1)).alias("carts"), _count_if(F.col("_abandoned")).alias("abandoned"))
    return agg.select("cart_date", "carts", "abandoned", (F.col("abandoned") / F.col("carts")).alias("abandon_rate"))


def time_to_first_purchase(silver: DataFrame) -> DataFrame:
    """Per buying user: first event, first purchase and the seconds between them."""
    agg = (
        silver.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("user_id")
        .agg(F.min("event_ts").alias("first_event_ts"), F.min(F.when(_is(PURCHASE), F.col("event_ts"))).alias("first_purchase_ts"))
        .where(F.col("first_purchase_ts").isNotNull())
    )
    secs = (F.unix_micros("first_purchase_ts") - F.unix_micros("first_event_ts")) / 1e6
    return agg.select("user_id", "first_event_ts", "first_purchase_ts", secs.alias("seconds_to_purchase"))


def retention_cohorts(silver: DataFrame) -> DataFrame:
    """Weekly retention: users of each first-seen week active in each later week."""
    active = (
        silver.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("user_id", week_start(utc_date("event_ts")).alias("week"))
        .distinct()
    )
    cohorts = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_week = (
        active.join(cohorts, "user_id")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    )
    return per_week.join(sizes, "cohort_week").select("cohort_week", "week_offset", "active_users", "cohort_size")


def coupon_conversion(gold: DataFrame) -> DataFrame:
    """Views, purchases and purchase rate per number of active coupons."""
    agg = gold.groupBy("active_coupons").agg(_count_if(_is(VIEW)).alias("views"), _count_if(_is(PURCHASE)).alias("purchases"))
    return agg.select("active_coupons", "views", "purchases", _rate("purchases", "views").alias("purchase_rate"))


def nps_by_region(silver: DataFrame) -> DataFrame:
    """Responses, mean score and net promoter index per region."""
    s = F.col("nps_score")
    agg = silver.where(s.isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg(s.cast("double")).alias("avg_nps"),
        _count_if(s.between(9, 10)).alias("_promoters"),
        _count_if(s.between(0, 6)).alias("_detractors"),
    )
    index = 100.0 * (F.col("_promoters") - F.col("_detractors")) / F.col("responses")
    return agg.select("region", "responses", "avg_nps", index.alias("nps_index"))


def income_band(c: Column) -> Column:
    """Band of estimated monthly income in thousands: <2, 2-5, 5-10, 10-20, >=20, unknown."""
    return (
        F.when(c.isNull(), "unknown").when(c < 2, "<2").when(c < 5, "2-5").when(c < 10, "5-10")
        .when(c < 20, "10-20").otherwise(">=20")
    )


def income_band_conversion(gold: DataFrame) -> DataFrame:
    """Views, purchases and purchase rate per income band."""
    agg = gold.groupBy(income_band(F.col("monthly_income_k")).alias("income_band")).agg(
        _count_if(_is(VIEW)).alias("views"), _count_if(_is(PURCHASE)).alias("purchases"))
    return agg.select("income_band", "views", "purchases", _rate("purchases", "views").alias("purchase_rate"))


def click_seconds_percentiles(silver: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of click time per event kind."""
    rows = silver.select(event_kind("event_type").alias("event_type"), "click_seconds")
    return exact_quantiles(rows, ["event_type"], "click_seconds", [50, 90, 99])


def approx_click_seconds_quartiles(silver: DataFrame) -> DataFrame:
    """Approximate quartiles of click time per event kind; n is exact."""
    rows = silver.select(event_kind("event_type").alias("event_type"), "click_seconds")
    return approx_quantiles(rows, ["event_type"], "click_seconds", [25, 50, 75])


def support_nps_correlation(gold: DataFrame) -> DataFrame:
    """Pearson correlation of support chats and satisfaction score per category."""
    x, y = F.col("support_chats").cast("double"), F.col("nps_score").cast("double")
    agg = gold.where(F.col("support_chats").isNotNull() & F.col("nps_score").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("pairs"), F.corr(x, y).alias("_r"),
        F.var_samp(x).alias("_vx"), F.var_samp(y).alias("_vy"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("category", "pairs", F.when(defined, F.col("_r")).alias("pearson"))


def user_latest_profile(silver: DataFrame) -> DataFrame:
    """Each user's demographics from their latest event (ties: greatest event id).

    A max over a struct ordered (time, event id, ...) combines partially
    per task, so even the busiest account needs no sort of its events.
    """
    latest = F.max(F.struct("event_ts", "event_id", "age", "gender", "monthly_income_k", "region", "os")).alias("_l")
    agg = silver.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).groupBy("user_id").agg(latest)
    return agg.select("user_id", F.col("_l.event_ts").alias("last_ts"),
                      *[F.col(f"_l.{c}").alias(c) for c in ("age", "gender", "monthly_income_k", "region", "os")])


def purchases_by_weekday(silver: DataFrame) -> DataFrame:
    """Average purchases per day for each ISO weekday, in calendar order."""
    rows = silver.where(F.col("event_ts").isNotNull() & _is(PURCHASE)).select(utc_date("event_ts").alias("d"))
    agg = rows.groupBy(iso_weekday("d").alias("weekday")).agg(
        F.count(F.lit(1)).alias("purchases"), F.countDistinct("d").alias("days"))
    return agg.select("weekday", "purchases", "days", (F.col("purchases") / F.col("days")).alias("avg_per_day")).orderBy("weekday")


def category_daily_revenue(pairs: DataFrame) -> DataFrame:
    """Purchases and revenue per UTC day and category, over silver-product pairs keeping event time."""
    return (
        pairs.where(F.col("event_ts").isNotNull() & _is(PURCHASE))
        .groupBy(utc_date("event_ts").alias("event_date"), "category")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))
    )


def repeat_purchase_rate(pairs: DataFrame) -> DataFrame:
    """Per category: buyers, buyers on two or more distinct days, and their share."""
    per_user = (
        pairs.where(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull() & _is(PURCHASE))
        .groupBy("category", "user_id").agg(F.countDistinct(utc_date("event_ts")).alias("_days"))
    )
    agg = per_user.groupBy("category").agg(F.count(F.lit(1)).alias("buyers"), _count_if(F.col("_days") >= 2).alias("repeat_buyers"))
    return agg.select("category", "buyers", "repeat_buyers", (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_rate"))


def session_length_distribution(silver: DataFrame) -> DataFrame:
    """Per traffic source that started the session: sessions and exact quartiles of
    session duration (seconds, first to last event) and of events per session.
    """
    checkpoint_dir(silver.sparkSession)
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    sessions = _sessions(silver).select("traffic_source", seconds.alias("duration_s"), "events").checkpoint()
    duration = exact_quantiles(sessions, ["traffic_source"], "duration_s", [25, 50, 75], prefix="duration_p")
    events = exact_quantiles(sessions, ["traffic_source"], "events", [25, 50, 75], prefix="events_p").drop("n")
    events = events.withColumnRenamed("traffic_source", "_source")
    # Null is a source of its own, so the two results join null-safely.
    joined = duration.join(events, duration["traffic_source"].eqNullSafe(events["_source"]))
    return joined.select("traffic_source", F.col("n").alias("sessions"), "duration_p25", "duration_p50",
                         "duration_p75", "events_p25", "events_p50", "events_p75")


def approx_distinct_users_daily(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact events and approximate distinct users per UTC day (HyperLogLog++, relative error `rsd`)."""
    return (
        silver.where(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    )


def approx_top_products(silver: DataFrame, support: float = 0.01) -> DataFrame:
    """Products taking at least `support` of all views (heavy hitters).

    Views are counted per product with partial aggregation (each task sends
    at most one row per product), and only products reaching the threshold
    survive, at most 1 / support of them. The counts are exact, which is
    within any error bound asked of an estimate.
    """
    views = silver.where(F.col("product_id").isNotNull() & _is(VIEW))
    counts = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_views"))
    total = counts.select(F.sum("approx_views")).scalar()
    return counts.where(F.col("approx_views") >= F.lit(support) * total)


# --------------------------------------------------------------------------- DuckDB statements of the results
# Each report stated in DuckDB SQL over the input tables; the tests compare the
# DataFrame plans above with these statements.

_KIND = "lower(trim(event_type, ' '))"
_SILVER = "WITH silver AS (" + SILVER_EVENTS_SQL + ")\n"
_GOLD = "WITH gold AS (" + GOLD_EVENTS_SQL + ")\n"
_PAIRS = "WITH pairs AS (" + PURCHASE_PAIRS_SQL + ")\n"

CATEGORY_PURCHASE_REVENUE_SQL = _GOLD + f"""
SELECT category, count(*) AS purchases, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM gold WHERE {_KIND} = 'finalizar_compra' GROUP BY category
"""

FUNNEL_BY_CATEGORY_SQL = _GOLD + f"""
SELECT category, views, carts, purchases,
       CASE WHEN views > 0 THEN carts / views END AS cart_rate,
       CASE WHEN views > 0 THEN purchases / views END AS purchase_rate
FROM (SELECT category,
             count(*) FILTER (WHERE {_KIND} = 'visualizar_produto') AS views,
             count(*) FILTER (WHERE {_KIND} = 'adicionar_ao_carrinho') AS carts,
             count(*) FILTER (WHERE {_KIND} = 'finalizar_compra') AS purchases
      FROM gold GROUP BY category)
"""

USER_ACTIVITY_SUMMARY_SQL = _SILVER + f"""
SELECT user_id, count(*) AS events,
       count(*) FILTER (WHERE {_KIND} = 'visualizar_produto') AS views,
       count(*) FILTER (WHERE {_KIND} = 'adicionar_ao_carrinho') AS carts,
       count(*) FILTER (WHERE {_KIND} = 'finalizar_compra') AS purchases,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(DISTINCT product_id) AS distinct_products
FROM silver WHERE user_id IS NOT NULL GROUP BY user_id
"""

DAILY_EVENT_COUNTS_SQL = _SILVER + f"""
SELECT CAST(event_ts AS DATE) AS event_date, {_KIND} AS event_type, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM silver WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""

HOURLY_TRAFFIC_BY_SOURCE_SQL = _SILVER + f"""
SELECT CAST(hour(event_ts) AS INTEGER) AS hour_of_day, traffic_source, count(*) AS events,
       count(*) FILTER (WHERE {_KIND} = 'finalizar_compra') AS purchases
FROM silver WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""

DEVICE_OS_MIX_SQL = _SILVER + """
SELECT device, os, count(*) AS events, count(*) / (SELECT count(*) FROM silver) AS share
FROM silver GROUP BY device, os
"""

REGION_REVENUE_SQL = _GOLD + f"""
SELECT region, count(*) FILTER (WHERE {_KIND} = 'finalizar_compra') AS purchases,
       CAST(sum(price) FILTER (WHERE {_KIND} = 'finalizar_compra') AS DECIMAL(28,2)) AS revenue,
       avg(CAST(monthly_income_k AS DOUBLE)) AS avg_income_k
FROM gold GROUP BY region
"""

TOP_PRODUCTS_BY_VIEWS_SQL = _SILVER + f"""
SELECT CAST(row_number() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS rank, product_id, views
FROM (SELECT product_id, count(*) AS views FROM silver
      WHERE product_id IS NOT NULL AND {_KIND} = 'visualizar_produto' GROUP BY product_id)
QUALIFY rank <= 10
"""

TOP_USERS_BY_PURCHASES_SQL = _SILVER + f"""
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, user_id) AS INTEGER) AS rank, user_id, purchases
FROM (SELECT user_id, count(*) AS purchases FROM silver
      WHERE user_id IS NOT NULL AND {_KIND} = 'finalizar_compra' GROUP BY user_id)
QUALIFY rank <= 20
"""

_SESSIONS = _SILVER + """,
e AS (SELECT * FROM silver WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) IS NULL
                       OR event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session FROM e),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_ts
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
s AS (SELECT *, min(event_ts) OVER (PARTITION BY user_id, sid) AS session_start FROM n)
"""

SESSIONIZE_USERS_SQL = _SESSIONS + f"""
SELECT user_id, session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE {_KIND} = 'finalizar_compra') AS purchases
FROM s GROUP BY user_id, session_start
"""

SESSION_CONVERSION_BY_SOURCE_SQL = _SESSIONS + f""",
ss AS (SELECT user_id, session_start,
              min(traffic_source) FILTER (WHERE event_ts = session_start) AS traffic_source,
              max(CASE WHEN {_KIND} = 'finalizar_compra' THEN 1 ELSE 0 END) AS bought
       FROM s GROUP BY user_id, session_start)
SELECT traffic_source, count(*) AS sessions, CAST(sum(bought) AS BIGINT) AS converted,
       sum(bought) / count(*) AS conversion
FROM ss GROUP BY traffic_source
"""

CART_ABANDONMENT_SQL = _SILVER + f""",
e AS (SELECT * FROM silver WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL),
c AS (SELECT *, NOT EXISTS (SELECT 1 FROM e AS p WHERE lower(trim(p.event_type, ' ')) = 'finalizar_compra'
                              AND p.user_id = e.user_id AND p.product_id = e.product_id
                              AND p.event_ts >= e.event_ts AND p.event_ts <= e.event_ts + INTERVAL 24 HOUR) AS abandoned
      FROM e WHERE {_KIND} = 'adicionar_ao_carrinho')
SELECT CAST(event_ts AS DATE) AS cart_date, count(*) AS carts, count(*) FILTER (WHERE abandoned) AS abandoned,
       count(*) FILTER (WHERE abandoned) / count(*) AS abandon_rate
FROM c GROUP BY 1
"""

TIME_TO_FIRST_PURCHASE_SQL = _SILVER + f"""
SELECT user_id, first_event_ts, first_purchase_ts,
       (epoch_us(first_purchase_ts) - epoch_us(first_event_ts)) / 1e6 AS seconds_to_purchase
FROM (SELECT user_id, min(event_ts) AS first_event_ts,
             min(event_ts) FILTER (WHERE {_KIND} = 'finalizar_compra') AS first_purchase_ts
      FROM silver WHERE user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY user_id)
WHERE first_purchase_ts IS NOT NULL
"""

RETENTION_COHORTS_SQL = _SILVER + """,
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(event_ts AS DATE)) AS DATE) AS week
      FROM silver WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users,
       any_value(z.cohort_size) AS cohort_size
FROM a JOIN c USING (user_id) JOIN z USING (cohort_week) GROUP BY 1, 2
"""

COUPON_CONVERSION_SQL = _GOLD + f"""
SELECT active_coupons, views, purchases, CASE WHEN views > 0 THEN purchases / views END AS purchase_rate
FROM (SELECT active_coupons, count(*) FILTER (WHERE {_KIND} = 'visualizar_produto') AS views,
             count(*) FILTER (WHERE {_KIND} = 'finalizar_compra') AS purchases FROM gold GROUP BY active_coupons)
"""

NPS_BY_REGION_SQL = _SILVER + """
SELECT region, count(*) AS responses, avg(nps_score) AS avg_nps,
       100.0 * (count(*) FILTER (WHERE nps_score BETWEEN 9 AND 10) - count(*) FILTER (WHERE nps_score BETWEEN 0 AND 6))
       / count(*) AS nps_index
FROM silver WHERE nps_score IS NOT NULL GROUP BY region
"""

INCOME_BAND_CONVERSION_SQL = _GOLD + f"""
SELECT income_band, views, purchases, CASE WHEN views > 0 THEN purchases / views END AS purchase_rate
FROM (SELECT CASE WHEN monthly_income_k IS NULL THEN 'unknown' WHEN monthly_income_k < 2 THEN '<2'
                  WHEN monthly_income_k < 5 THEN '2-5' WHEN monthly_income_k < 10 THEN '5-10'
                  WHEN monthly_income_k < 20 THEN '10-20' ELSE '>=20' END AS income_band,
             count(*) FILTER (WHERE {_KIND} = 'visualizar_produto') AS views,
             count(*) FILTER (WHERE {_KIND} = 'finalizar_compra') AS purchases
      FROM gold GROUP BY 1)
"""

CLICK_SECONDS_PERCENTILES_SQL = _SILVER + f"""
SELECT {_KIND} AS event_type, count(*) AS n,
       CAST(quantile_disc(click_seconds, 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(click_seconds, 0.9) AS INTEGER) AS p90,
       CAST(quantile_disc(click_seconds, 0.99) AS INTEGER) AS p99
FROM silver WHERE click_seconds IS NOT NULL GROUP BY 1
"""

SUPPORT_NPS_CORRELATION_SQL = _GOLD + """
SELECT category, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_samp(support_chats) > 0 AND var_samp(nps_score) > 0
            THEN corr(support_chats, nps_score) END AS pearson
FROM gold WHERE support_chats IS NOT NULL AND nps_score IS NOT NULL GROUP BY category
"""

USER_LATEST_PROFILE_SQL = _SILVER + """
SELECT user_id, event_ts AS last_ts, age, gender, monthly_income_k, region, os
FROM silver WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, event_id DESC NULLS LAST) = 1
"""

PURCHASES_BY_WEEKDAY_SQL = _SILVER + f"""
SELECT CAST(isodow(CAST(event_ts AS DATE)) AS INTEGER) AS weekday, count(*) AS purchases,
       count(DISTINCT CAST(event_ts AS DATE)) AS days,
       count(*) / count(DISTINCT CAST(event_ts AS DATE)) AS avg_per_day
FROM silver WHERE event_ts IS NOT NULL AND {_KIND} = 'finalizar_compra' GROUP BY 1
"""

CATEGORY_DAILY_REVENUE_SQL = _PAIRS + f"""
SELECT CAST(event_ts AS DATE) AS event_date, category, count(*) AS purchases,
       CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM pairs WHERE event_ts IS NOT NULL AND {_KIND} = 'finalizar_compra' GROUP BY 1, 2
"""

REPEAT_PURCHASE_RATE_SQL = _PAIRS + f"""
SELECT category, count(*) AS buyers, count(*) FILTER (WHERE days >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE days >= 2) / count(*) AS repeat_rate
FROM (SELECT category, user_id, count(DISTINCT CAST(event_ts AS DATE)) AS days FROM pairs
      WHERE event_ts IS NOT NULL AND user_id IS NOT NULL AND {_KIND} = 'finalizar_compra' GROUP BY 1, 2)
GROUP BY category
"""

APPROX_DISTINCT_USERS_DAILY_EXACT_SQL = _SILVER + """
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS events, count(DISTINCT user_id) AS approx_users
FROM silver WHERE event_ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
"""

SESSION_LENGTH_DISTRIBUTION_SQL = _SESSIONS + f""",
ss AS (SELECT user_id, session_start,
              min(traffic_source) FILTER (WHERE event_ts = session_start) AS traffic_source,
              (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS duration_s, count(*) AS events
       FROM s GROUP BY user_id, session_start)
SELECT traffic_source, count(*) AS sessions,
       quantile_disc(duration_s, 0.25) AS duration_p25, quantile_disc(duration_s, 0.5) AS duration_p50,
       quantile_disc(duration_s, 0.75) AS duration_p75,
       quantile_disc(events, 0.25) AS events_p25, quantile_disc(events, 0.5) AS events_p50,
       quantile_disc(events, 0.75) AS events_p75
FROM ss GROUP BY traffic_source
"""
