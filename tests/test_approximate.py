"""Queries without an exact statement, checked against exact values and their stated bounds."""

from collections import Counter

import math

import pytest

from tests.compare import duck, rows_of
from vitrine import jobs
from vitrine.plans import analytics, medallion


@pytest.fixture(scope="module")
def con(medium):
    return duck(medium)


def test_approx_distinct_users_within_five_percent(spark, medium, con):
    got = {r.event_date: (r.events, r.approx_users) for r in jobs.approx_distinct_users_daily(spark, medium).collect()}
    want = {r[0]: (r[1], r[2]) for r in con.execute(analytics.APPROX_DISTINCT_USERS_DAILY_EXACT_SQL).fetchall()}
    assert set(got) == set(want)
    for day, (events, users) in want.items():
        assert got[day][0] == events
        assert abs(got[day][1] - users) <= 0.05 * users


def test_approx_quartiles_rank_within_one_percent(spark, medium, con):
    silver = medallion.SILVER_EVENTS_SQL
    values = {}
    for kind, v in con.execute(
            f"SELECT lower(trim(event_type, ' ')), click_seconds FROM ({silver}) WHERE click_seconds IS NOT NULL"
    ).fetchall():
        values.setdefault(kind, []).append(v)
    for r in jobs.approx_click_seconds_quartiles(spark, medium).collect():
        vals = sorted(values[r.event_type])
        n = len(vals)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo, hi = vals.index(q) + 1, n - vals[::-1].index(q)  # ranks held by that value
            # Whole ranks only: a small group's band p*n +- 1% may hold no whole rank at all.
            assert math.floor(p * n - 0.01 * n) <= hi and lo <= math.ceil(p * n + 0.01 * n)


def test_heavy_hitters_bounds(spark, medium, con):
    silver = medallion.SILVER_EVENTS_SQL
    views = Counter(dict(con.execute(
        f"SELECT product_id, count(*) FROM ({silver}) WHERE product_id IS NOT NULL "
        f"AND lower(trim(event_type, ' ')) = 'visualizar_produto' GROUP BY 1").fetchall()))
    total = sum(views.values())
    got = {r.product_id: r.approx_views for r in jobs.approx_top_products(spark, medium).collect()}
    assert all(p in got for p, c in views.items() if c >= 0.011 * total)
    assert all(views[p] >= 0.009 * total for p in got)
    assert all(abs(got[p] - views[p]) <= 0.001 * total for p in got)


def test_approx_profile_quartiles_are_column_values(spark, medium, con):
    got = {r.column_name: r for r in jobs.summary_stats_approx(spark, medium).collect()}
    exact = {r.column_name: r for r in jobs.summary_stats(spark, medium).collect()}
    for name, r in got.items():
        assert (r["count"], round(r.mean, 9), r["min"], r["max"]) == (
            exact[name]["count"], round(exact[name].mean, 9), exact[name]["min"], exact[name]["max"])
        vals = sorted(v for (v,) in con.execute(f"SELECT {name} FROM daily_forecast WHERE {name} IS NOT NULL").fetchall())
        n = len(vals)
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert q in vals
            lo, hi = vals.index(q) + 1, n - vals[::-1].index(q)
            assert math.floor(p * n - 0.01 * n) <= hi and lo <= math.ceil(p * n + 0.01 * n)


def test_preview_is_contained_in_the_table(spark, medium, con):
    got = rows_of(tuple(r) for r in jobs.preview_limit(spark, medium).collect())
    table = rows_of(con.execute("SELECT * FROM daily_forecast").fetchall())
    assert sum(got.values()) == min(100, sum(table.values()))
    assert not (got - table)


def test_latest_profile_takes_the_latest_row(spark, medium, con):
    got = rows_of(tuple(r) for r in jobs.user_latest_profile(spark, medium).collect())
    want = rows_of(con.execute(analytics.USER_LATEST_PROFILE_SQL).fetchall())
    assert got == want
