"""Looking back from purchases and price changes, against plain Python over made-up rows with many ties."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from vitrine.plans import journeys
from vitrine.schemas import PURCHASE, VIEW

START = dt.datetime(2024, 3, 1)
SILVER = "user_id string, event_type string, event_ts timestamp, traffic_source string, product_id string"
CHANGES = "change_id long, product_id string, changed_at timestamp, price decimal(18,2)"


def made_up_events(n=400, days=20, seed=5):
    r = random.Random(seed)
    # half days make many events fall exactly on the edges of a window
    return [(r.choice(["a", "b", "B ", "U0000000000", None]), r.choice([VIEW, PURCHASE, " " + VIEW.upper()]),
             r.choice([START + dt.timedelta(hours=12 * r.randrange(2 * days)), None] + [START + dt.timedelta(seconds=r.randrange(days * 86400))] * 3),
             r.choice(["busca", "email", None, None]), r.choice(["P1", "P2", "P3", "P4", "P5", None])) for _ in range(n)]


def test_attribution(spark):
    events = made_up_events(150, 60)
    products = [("P1", "x", Decimal("10.00")), ("P1", "y", Decimal("5.50")), ("P2", "x", None), (None, "x", Decimal("1.00"))]
    purchases, revenue = defaultdict(float), defaultdict(float)
    for user, kind, t, _, product in events:
        for p, _, price in products:
            if kind == PURCHASE and user and t and p and p == product:
                seen = {s for u, _, when, s, _ in events if u == user and when and s and t - dt.timedelta(days=7) <= when <= t} or {None}
                for s in seen:
                    purchases[s] += 1 / len(seen)
                    revenue[s] += float(price or 0) / len(seen)
    got = journeys.purchase_attribution_by_source(
        spark.createDataFrame(events, SILVER), spark.createDataFrame(products, "product_id string, category string, price decimal(18,2)")).collect()
    assert None in purchases and len(purchases) == 3
    assert {r.traffic_source: (round(r.purchases, 9), round(r.revenue or 0, 9)) for r in got} == {
        s: (round(n, 9), round(revenue[s], 9)) for s, n in purchases.items()}


def test_revenue_is_null_without_prices(spark):
    events = [("a", PURCHASE, START, None, "P1")]
    got = journeys.purchase_attribution_by_source(
        spark.createDataFrame(events, SILVER), spark.createDataFrame([("P1", "x", None)], "product_id string, category string, price decimal(18,2)"))
    assert [tuple(r) for r in got.collect()] == [(None, 1.0, None)]


def test_products_viewed_together(spark):
    r = random.Random(3)
    # one customer viewed nearly everything, the others a few products
    events = [(r.choice(["c0", "C0 ", "c0", f"c{r.randrange(9)}", "u0000000000", " "]), VIEW, None, None, f"P{r.randrange(30)}") for _ in range(300)]
    viewed = defaultdict(set)
    for user, _, _, _, product in events:
        if user.strip().lower() not in ("", "u0000000000"):
            viewed[user.strip().lower()].add(product)
    counts = Counter((a, b) for products in viewed.values() for a in products for b in products if a != b)
    want = set()
    for a in {a for a, _ in counts}:
        best = sorted((-n, y) for (x, y), n in counts.items() if x == a)[:5]
        want |= {(a, i + 1, y, -n) for i, (n, y) in enumerate(best)}
    silver = spark.createDataFrame(events, SILVER)
    for block in (3, 500):
        assert set(map(tuple, journeys.products_also_viewed(silver, block=block).collect())) == want


def test_more_pairs_of_products_are_counted_in_more_tasks(spark):
    """Three customers who each viewed the same 100 products, made up for the test."""
    silver = spark.range(300).selectExpr("concat('u', id % 3) as user_id", f"'{VIEW}' as event_type", "concat('P', id div 3) as product_id")
    got = journeys.products_also_viewed(silver, block=20, task_pairs=100)
    assert got.count() == 500 and got.where("customers <> 3").count() == 0
    plan = got._jdf.queryExecution().toString()
    assert plan.count(f", {3 * 100 * 99 // 2 // 100 + 1}), REPARTITION_BY_NUM") >= 2


def test_price_changes(spark):
    events = made_up_events(400, 60)
    r = random.Random(8)
    changes = [(i, f"P{r.randrange(1, 4)}", START + dt.timedelta(hours=12 * r.randrange(100)), r.choice([Decimal("1.00"), Decimal("2.00"), None]))
               for i in range(40)]
    window, want, last = dt.timedelta(days=14), set(), {}
    for i, p, at, price in sorted(changes, key=lambda c: (c[2], c[0])):
        if price is None:
            continue
        if p in last and last[p] != price:
            def count(kind, start, end):
                return sum(1 for _, k, t, _, q in events if t and q == p and k.strip().lower() == kind and start <= t < end)
            want.add((i, p, at, last[p], price, count(VIEW, at - window, at), count(PURCHASE, at - window, at),
                      count(VIEW, at, at + window), count(PURCHASE, at, at + window)))
        last[p] = price
    got = journeys.price_change_impact(spark.createDataFrame(events, SILVER), spark.createDataFrame(changes + changes[:9], CHANGES))
    assert set(map(tuple, got.collect())) == want and len(want) > 5


def test_empty_tables(spark):
    silver, changes = spark.createDataFrame([], SILVER), spark.createDataFrame([], CHANGES)
    products = spark.createDataFrame([], "product_id string, category string, price decimal(18,2)")
    assert journeys.purchase_attribution_by_source(silver, products).count() == 0
    assert journeys.products_also_viewed(silver).count() == 0
    assert journeys.price_change_impact(silver, changes).count() == 0
