"""Operators checked against brute-force versions on small made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.operators.asof import asof_join
from vitrine.operators.dedup import distinct_records
from vitrine.operators.joins import join_dimension
from vitrine.operators.quantiles import exact_quantiles
from vitrine.operators.sessions import find_sessions
from vitrine.plans import analytics

T0 = dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone.utc)


def made_up_events(n=600, seed=3):
    """Made-up (user, time) rows: one very busy user, exact 30-minute gaps, repeats and bucket edges."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = "hot" if i % 3 == 0 else f"u{rnd.randint(1, 8)}"
        minutes = rnd.choice([0, 29, 30, 31, 59, 60, 61, 90, 120, 600]) + rnd.randint(0, 3000)
        rows.append((user, T0 + dt.timedelta(minutes=minutes, microseconds=rnd.choice([0, 0, 1]))))
    rows += [("edge", T0 + dt.timedelta(minutes=50)), ("edge", T0 + dt.timedelta(minutes=80)),
             ("edge", T0 + dt.timedelta(minutes=110)), ("edge", T0 + dt.timedelta(minutes=140, microseconds=1))]
    return rows


def brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    """(user, start, end, events, events at full minutes, least source at the start) of each session."""
    out, open_session = [], {}
    for user, t, source in sorted(rows):
        if user not in open_session or t - open_session[user][-1][0] > gap:
            open_session[user] = []
            out.append((user, open_session[user]))
        open_session[user].append((t, source))
    return sorted((u, s[0][0], s[-1][0], len(s), sum(t.microsecond == 0 for t, _ in s), min(x for t, x in s if t == s[0][0])) for u, s in out)


@pytest.mark.parametrize("bucket_seconds", [600, 1800, 3600])
def test_sessions_match_brute_force(spark, bucket_seconds):
    rows = [(u, t, "abc"[i % 3]) for i, (u, t) in enumerate(made_up_events(seed=bucket_seconds))]
    df = spark.createDataFrame(rows, "user_id string, event_ts timestamp, source string")
    full = F.date_trunc("second", "event_ts") == F.col("event_ts")
    found = find_sessions(df, counts={"full": full}, first_values=["source"], bucket_seconds=bucket_seconds).collect()
    utc = dt.timezone.utc
    got = sorted((r.user_id, r.session_start.replace(tzinfo=utc), r.session_end.replace(tzinfo=utc), r.events, r.full, r.source) for r in found)
    assert got == brute_sessions(rows)


@pytest.mark.parametrize("job", [jobs.sessionize_users, jobs.session_conversion_by_source, jobs.cart_abandonment])
def test_events_are_read_once(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(5)
    # Made-up changes and events for the test; equal change times and a hot key included.
    changes = [(f"p{rnd.randint(1, 3)}", T0 + dt.timedelta(hours=rnd.randint(0, 200)), cid, float(cid))
               for cid in range(1, 60)]
    changes.append(("p1", changes[0][1], 1000, 1000.0))
    events = [(i, "p1" if i % 2 else f"p{rnd.randint(1, 4)}", T0 + dt.timedelta(hours=rnd.randint(-5, 220)))
              for i in range(400)]
    events.append((999, "p1", changes[0][1]))
    left = spark.createDataFrame(events, "event_id int, product_id string, event_ts timestamp")
    right = spark.createDataFrame(changes, "product_id string, changed_at timestamp, change_id int, price double")
    got = {r.event_id: (r.m.change_id if r.m else None)
           for r in asof_join(left, right, "product_id", "event_ts", "changed_at", "change_id", ["price"], "m",
                              bucket_seconds=86400).collect()}
    want = {}
    for eid, pid, ts in events:
        cands = [(c[1], c[2]) for c in changes if c[0] == pid and c[1] <= ts]
        want[eid] = max(cands)[1] if cands else None
    assert got == want


def test_exact_quantiles_match_numpy_lower_rule(spark):
    rnd = random.Random(1)
    rows = [("a", rnd.randint(0, 50)) for _ in range(301)] + [("b", v) for v in (1, 2, 3, 4)] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: (r.n, r.p50, r.p90) for r in exact_quantiles(df, ["g"], "v", [50, 90]).collect()}
    a = np.array([v for g, v in rows if g == "a"])
    assert got["a"] == (301, int(np.percentile(a, 50, method="inverted_cdf")), int(np.percentile(a, 90, method="inverted_cdf")))
    assert got["b"] == (4, 2, 4)
    assert "c" not in got


def test_distinct_records_treats_nulls_as_equal(spark):
    rows = [("a", None), ("a", None), (None, "a"), ("a", ""), ("a", "")]
    df = spark.createDataFrame(rows, "x string, y string")
    assert sorted(map(tuple, distinct_records(df, ["x", "y"]).collect()), key=str) == sorted(
        [("a", None), (None, "a"), ("a", "")], key=str)


def test_dimension_join_keeps_repeated_keys(spark):
    fact = spark.createDataFrame([("p1", 1), ("p2", 2), (None, 3), ("p9", 4)], "product_id string, v int")
    dim = spark.createDataFrame([("p1", "A"), ("p1", "B"), ("p2", "C")], "product_id string, category string")
    got = sorted(tuple(r) for r in join_dimension(fact, dim, "product_id").select("v", "category").collect())
    assert got == [(1, "A"), (1, "B"), (2, "C")]


def test_cart_abandonment_window_ends_are_inclusive(spark):
    # Made-up silver rows for the test.
    rows = [
        ("u1", "p1", "adicionar_ao_carrinho", T0),
        ("u1", "p1", "finalizar_compra", T0 + dt.timedelta(hours=24)),          # exactly 24 h: not abandoned
        ("u2", "p1", "adicionar_ao_carrinho", T0),
        ("u2", "p1", "finalizar_compra", T0 + dt.timedelta(hours=24, microseconds=1)),  # too late
        ("u3", "p1", " ADICIONAR_AO_CARRINHO", T0 + dt.timedelta(hours=23)),
        ("u3", "p1", "finalizar_compra", T0 + dt.timedelta(hours=23)),           # same instant counts
        ("u4", "p1", "adicionar_ao_carrinho", T0),
        ("u4", "p2", "finalizar_compra", T0),                                     # other product
        ("u4", "p1", "adicionar_ao_carrinho", T0),                                # repeated cart counts twice
    ]
    df = spark.createDataFrame(rows, "user_id string, product_id string, event_type string, event_ts timestamp")
    got = {r.cart_date: (r.carts, r.abandoned) for r in analytics.cart_abandonment(df).collect()}
    assert got == {dt.date(2024, 3, 1): (5, 3)}


def test_partial_aggregates_combine_for_a_hot_key(spark):
    # Made-up events: one account holding most rows.
    rows = [("U0", "finalizar_compra", T0 + dt.timedelta(minutes=i)) for i in range(500)]
    rows += [(f"U{i}", "finalizar_compra", T0) for i in range(1, 50)]
    df = spark.createDataFrame(rows, "user_id string, event_type string, event_ts timestamp").repartition(8)
    top = analytics.top_users_by_purchases(df.withColumn("product_id", F.lit("p")), n=2).collect()
    assert [(r.rank, r.user_id, r.purchases) for r in top] == [(1, "U0", 500), (2, "U1", 1)]


def test_change_validity_matches_brute_force(spark):
    from vitrine.plans.products import change_validity

    rnd = random.Random(8)
    # Made-up change feed: one product changed very often, shared times, copies of one change.
    changes = []
    for cid in range(1, 200):
        pid = "hot" if cid % 2 else f"p{rnd.randint(1, 5)}"
        at = T0 + dt.timedelta(hours=rnd.choice([0, 1, 23, 24, 25, 48, 300]) + rnd.randint(0, 3) * 24)
        changes.append((cid, pid, "n", "c", None, None, at))
    changes.append(changes[0])
    ddl = ("change_id int, product_id string, product_name string, category string, price decimal(18,2), "
           "brand string, changed_at timestamp")
    got = {r.change_id: (r.valid_to, r.is_current) for r in change_validity(spark.createDataFrame(changes, ddl)).collect()}
    want = {}
    distinct = sorted(set(changes), key=lambda c: (c[1], c[6], c[0]))
    for i, c in enumerate(distinct):
        nxt = distinct[i + 1] if i + 1 < len(distinct) and distinct[i + 1][1] == c[1] else None
        want[c[0]] = (nxt[6] if nxt else None, nxt is None)
    norm = {k: (v[0].replace(tzinfo=dt.timezone.utc) if v[0] else None, v[1]) for k, v in got.items()}
    assert norm == want


def test_sliced_quantiles_handle_null_groups_and_many_values(spark):
    rnd = random.Random(12)
    rows = [(None if i % 5 == 0 else "g", rnd.random() * 1000) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p25, r.p50, r.p99)
           for r in exact_quantiles(df, ["g"], "v", [25, 50, 99], slices=4, max_unsliced_values=10).collect()}
    small = {r.g: (r.n, r.p25, r.p50, r.p99) for r in exact_quantiles(df, ["g"], "v", [25, 50, 99]).collect()}
    assert small == got
    for key in (None, "g"):
        vals = np.array([v for g, v in rows if g == key])
        want = tuple(float(np.percentile(vals, p, method="inverted_cdf")) for p in (25, 50, 99))
        assert got[key] == (len(vals),) + want
    whole = exact_quantiles(df, [], "v", [50], slices=3, max_unsliced_values=10).collect()[0]
    assert whole.n == 3000 and whole.p50 == float(np.percentile([v for _, v in rows], 50, method="inverted_cdf"))
