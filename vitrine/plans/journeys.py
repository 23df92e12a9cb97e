"""What customers did before and besides a purchase: sources, products viewed together, price changes.

The plans look back over time windows without pairing events with events:
each day of a customer or product is reduced to a small summary first, so a
shared guest account or a best-seller is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.text import customer_id, event_kind
from vitrine.plans.medallion import PURCHASE_PAIRS_SQL, SILVER_EVENTS_SQL, gold_pairs
from vitrine.schemas import PURCHASE, VIEW
from vitrine.session import checkpoint_dir

DAY = 86_400_000_000  # microseconds
GUEST = "u0000000000"


def _day(t: Column) -> Column:
    return F.floor(t / DAY)


def purchase_attribution_by_source(silver: DataFrame, products: DataFrame, days: int = 7) -> DataFrame:
    """Purchases and revenue per traffic source, shared equally by the sources of the `days` days before each purchase.

    A source counts if one of the user's events of any type came from it, at
    the purchase's own time at the latest. Purchases without a source go to
    the null source. Purchases need a user and a time; a product id listed
    twice in the catalog counts twice, as in gold.

    Per user, source and day only the first and last time are kept. For a
    purchase on day d they decide day d (first time at or before it) and day
    d - `days` (last time late enough); sources of the days between always count.
    """
    t = F.unix_micros("event_ts")
    timed = silver.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    daily = (timed.where(F.col("traffic_source").isNotNull())
             .groupBy("user_id", "traffic_source", _day(t).alias("_seen")).agg(F.min(t).alias("_first"), F.max(t).alias("_last")))
    # Seen from a later day, a source counts for purchases between two times.
    after = daily.withColumn("_after", F.explode(F.sequence(F.lit(0), F.lit(days))))
    spans = after.select(
        "user_id", "traffic_source", (F.col("_seen") + F.col("_after")).alias("_day"),
        F.when(F.col("_after") == 0, F.col("_first")).alias("_from"),
        F.when(F.col("_after") == days, F.col("_last") + days * DAY).alias("_to"))
    # One row per user and day, with that user's distinct sources of those days.
    least, most = F.lit(-(2**63)), F.lit(2**63 - 1)
    sources = (
        spans.groupBy("user_id", "_day", "traffic_source")
        .agg(F.max(F.col("_from").isNull() & F.col("_to").isNull()).alias("_always"),
             F.coalesce(F.min("_from"), most).alias("_from"), F.coalesce(F.max("_to"), least).alias("_to"))
        .groupBy("user_id", "_day").agg(F.collect_list(F.struct("traffic_source", "_always", "_from", "_to")).alias("_sources"))
    )
    pairs = gold_pairs(timed.where(event_kind("event_type") == PURCHASE), products, columns=["user_id", "event_ts", "price"])
    bought = pairs.groupBy("user_id", t.alias("_t")).agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_paid"))
    credited = F.transform(
        F.filter("_sources", lambda s: s["_always"] | (s["_from"] <= F.col("_t")) | (s["_to"] >= F.col("_t"))),
        lambda s: s["traffic_source"])
    shared = (
        bought.withColumn("_day", _day(F.col("_t"))).join(sources, ["user_id", "_day"], "left")
        .select("_n", "_paid", F.coalesce(credited, F.array()).alias("_credited"))
        .select("_n", "_paid", F.greatest(F.size("_credited"), F.lit(1)).alias("_parts"),
                F.explode_outer("_credited").alias("traffic_source"))
    )
    # Whole sums per number of parts first, so that rounding does not depend on the order of rows.
    sums = shared.groupBy("traffic_source", "_parts").agg(F.sum("_n").alias("_n"), F.sum("_paid").alias("_paid"))
    return sums.groupBy("traffic_source").agg(
        F.sum(F.col("_n") / F.col("_parts")).alias("purchases"),
        F.sum(F.col("_paid").cast("double") / F.col("_parts")).alias("revenue"))


def products_also_viewed(silver: DataFrame, top: int = 5, block: int = 500, task_pairs: int = 1_000_000) -> DataFrame:
    """Per product, the `top` other products that most of its viewers also viewed, ties by product id.

    Each customer counts once for two products, whenever they viewed them;
    the shared guest account is many people and is left out.

    A customer's products are packed into blocks of about `block` and blocks
    meet each other, not products: a customer who viewed very many products
    becomes many even pieces of work, each of at most about `block` squared
    pairs, which are counted where they arise before anything is shuffled. A
    task counts about `task_pairs` pairs, however many there are.
    """
    checkpoint_dir(silver.sparkSession)
    views = silver.where((event_kind("event_type") == VIEW) & F.col("product_id").isNotNull()).select(
        customer_id("user_id").alias("_c"), "product_id").where(F.col("_c").isNotNull() & (F.col("_c") != GUEST)).distinct()
    sizes = views.groupBy("_c").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    blocks = (
        views.join(sizes, "_c")
        .groupBy("_c", F.pmod(F.xxhash64("product_id"), F.ceil(F.col("_n") / block)).alias("_b"))
        .agg(F.collect_list("product_id").alias("_p")).checkpoint()
    )
    others = blocks.select("_c", F.col("_b").alias("_b2"), F.col("_p").alias("_p2"))
    met = blocks.join(others, "_c").where(F.col("_b") <= F.col("_b2"))
    # Blocks are small but their pairs are not, so the number of tasks follows from the pairs.
    n_pairs = blocks.groupBy("_c").agg(F.sum(F.size("_p")).alias("_n")).agg(F.sum(F.col("_n") * (F.col("_n") - 1) / 2)).first()[0]
    tasks = max(int(n_pairs or 0) // task_pairs + 1, silver.sparkSession.sparkContext.defaultParallelism)
    piece = F.pmod(F.xxhash64("_c", "_b", "_b2"), F.lit(8 * tasks)).alias("_piece")
    pairs = (
        met.select(piece, "_b", "_b2", "_p", "_p2").repartition(tasks, "_piece")
        .select("_piece", "_b", "_b2", "_p2", F.explode("_p").alias("_x")).select("_piece", "_b", "_b2", "_x", F.explode("_p2").alias("_y"))
        .where((F.col("_b") < F.col("_b2")) | (F.col("_x") < F.col("_y")))
        .groupBy("_piece", F.least("_x", "_y").alias("_x"), F.greatest("_x", "_y").alias("_y")).agg(F.count(F.lit(1)).alias("_n"))
        .repartition(tasks, "_x", "_y").groupBy("_x", "_y").agg(F.sum("_n").alias("customers"))
    )
    both = pairs.select(F.explode(F.array(F.struct(F.col("_x").alias("product_id"), F.col("_y").alias("other_product_id")),
                                          F.struct(F.col("_y").alias("product_id"), F.col("_x").alias("other_product_id"))
                                          )).alias("_s"), "customers").select("_s.*", "customers")
    best = Window.partitionBy("product_id").orderBy(F.desc("customers"), "other_product_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "product_id", "rank", "other_product_id", "customers")


def price_change_impact(silver: DataFrame, changes: DataFrame, days: int = 14) -> DataFrame:
    """Views and purchases of a product in the `days` days before and after each change of its price.

    Changes without a price are ignored, and copies of one change count once.
    The change's own instant belongs to the time after it.

    Counts are differences of running counts, read at the two ends of each
    window and at the change, so overlapping windows cost nothing extra.
    Running counts are made per product and day and carried over by daily totals.
    """
    in_order = Window.partitionBy("product_id").orderBy("changed_at", "change_id")
    priced = (
        changes.where(F.col("price").isNotNull()).select("change_id", "product_id", "changed_at", "price").distinct()
        .withColumn("old_price", F.lag("price").over(in_order)).where(F.col("price") != F.col("old_price"))
        .withColumnRenamed("price", "new_price")
    )
    names = ["change_id", "product_id", "changed_at", "old_price", "new_price"]
    kind = event_kind("event_type")
    events = silver.where(F.col("event_ts").isNotNull() & F.col("product_id").isNotNull() & kind.isin(VIEW, PURCHASE)).select(
        "product_id", F.unix_micros("event_ts").alias("_t"), F.lit(None).cast("int").alias("_edge"),
        (kind == VIEW).cast("long").alias("_views"), (kind == PURCHASE).cast("long").alias("_purchases"),
        F.lit(None).cast(priced.select(F.struct(*names)).schema[0].dataType).alias("_change"))
    edges = priced.select(
        "product_id", F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)])).alias("_edge"), F.struct(*names).alias("_change")
    ).select("product_id", (F.unix_micros("_change.changed_at") + F.col("_edge") * days * DAY).alias("_t"), "_edge",
             F.lit(0).cast("long").alias("_views"), F.lit(0).cast("long").alias("_purchases"), "_change")
    rows = events.unionByName(edges).withColumn("_day", _day(F.col("_t")))
    counts = ["_views", "_purchases"]
    # Events before an edge's own instant count, those at it don't.
    earlier = Window.partitionBy("product_id", "_day").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    today = rows.select("product_id", "_day", "_edge", "_change", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in counts]
                        ).where(F.col("_edge").isNotNull())
    days_before = Window.partitionBy("product_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("product_id", "_day").agg(*[F.sum(c).alias(c) for c in counts]).select(
        "product_id", "_day", *[F.coalesce(F.sum(c).over(days_before), F.lit(0)).alias(f"{c}_before") for c in counts])
    at_edges = today.join(totals, ["product_id", "_day"])

    def until(edge: int, c: str) -> Column:
        return F.sum(F.when(F.col("_edge") == edge, F.col(c) + F.col(f"{c}_before")))

    return at_edges.groupBy("_change").agg(
        (until(0, "_views") - until(-1, "_views")).alias("views_before"),
        (until(0, "_purchases") - until(-1, "_purchases")).alias("purchases_before"),
        (until(1, "_views") - until(0, "_views")).alias("views_after"),
        (until(1, "_purchases") - until(0, "_purchases")).alias("purchases_after"),
    ).select("_change.*", "views_before", "purchases_before", "views_after", "purchases_after")


# --------------------------------------------------------------------------- DuckDB statements of the results
_KIND = "lower(trim(event_type, ' '))"

PURCHASE_ATTRIBUTION_BY_SOURCE_SQL = "WITH silver AS (" + SILVER_EVENTS_SQL + "), pairs AS (" + PURCHASE_PAIRS_SQL + f"""),
bought AS (SELECT row_number() OVER () AS id, user_id, event_ts, price FROM pairs
           WHERE {_KIND} = 'finalizar_compra' AND event_ts IS NOT NULL AND user_id IS NOT NULL),
seen AS (SELECT DISTINCT b.id, s.traffic_source FROM bought b JOIN silver s ON s.user_id = b.user_id
         AND s.event_ts BETWEEN b.event_ts - INTERVAL 168 HOURS AND b.event_ts WHERE s.traffic_source IS NOT NULL),
parts AS (SELECT b.id, price, traffic_source, count(*) OVER (PARTITION BY b.id) AS n FROM bought b LEFT JOIN seen ON seen.id = b.id)
SELECT traffic_source, sum(1.0::DOUBLE / n) AS purchases, sum(price::DOUBLE / n) AS revenue FROM parts GROUP BY 1
"""

PRODUCTS_ALSO_VIEWED_SQL = "WITH silver AS (" + SILVER_EVENTS_SQL + f"""),
v AS (SELECT DISTINCT lower(trim(user_id, ' ')) AS c, product_id FROM silver
      WHERE {_KIND} = 'visualizar_produto' AND product_id IS NOT NULL AND trim(user_id, ' ') NOT IN ('', 'U0000000000', 'u0000000000')),
n AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS customers
      FROM v a JOIN v b ON a.c = b.c AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, other_product_id) AS rank,
       other_product_id, customers FROM n QUALIFY rank <= 5
"""

PRICE_CHANGE_IMPACT_SQL = "WITH silver AS (" + SILVER_EVENTS_SQL + f"""),
e AS (SELECT product_id, event_ts AS t, {_KIND} = 'visualizar_produto' AS viewed, {_KIND} = 'finalizar_compra' AS bought FROM silver),
c AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY changed_at, change_id) AS old_price
      FROM (SELECT DISTINCT change_id, product_id, timezone('UTC', changed_at::TIMESTAMPTZ) AS changed_at, price FROM product_changes WHERE price IS NOT NULL))
SELECT change_id, c.product_id, changed_at, old_price, price AS new_price,
       count(*) FILTER (WHERE viewed AND t < changed_at) AS views_before,
       count(*) FILTER (WHERE bought AND t < changed_at) AS purchases_before,
       count(*) FILTER (WHERE viewed AND t >= changed_at) AS views_after,
       count(*) FILTER (WHERE bought AND t >= changed_at) AS purchases_after
FROM c LEFT JOIN e ON e.product_id = c.product_id AND t >= changed_at - INTERVAL 336 HOURS AND t < changed_at + INTERVAL 336 HOURS
WHERE price <> old_price GROUP BY ALL
"""
