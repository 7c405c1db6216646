"""Estimates within their error bounds; planning analyses against direct computations."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tiffin import jobs
from tiffin.plans import insights


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def con(path):
    c = duckdb.connect()
    for t in ["order_fact", "delivery_fact", "restaurant_dim", "customer_dim"]:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return c


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "sf0.1"])
def test_active_customer_estimate(spark, tables):
    exact = con(folder(tables)).execute(
        "SELECT count(DISTINCT o.customer_id) FROM order_fact o JOIN restaurant_dim r USING (restaurant_id)"
    ).fetchone()[0]
    est = jobs.approx_active_customers(spark, folder(tables)).collect()[0][0]
    if exact < 1000:
        assert est == exact
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_cost_quantile_ranks(spark, tables):
    c = con(folder(tables))
    rows = c.execute(
        "SELECT lower(strip_accents(r.city_name)) AS k, min(r.city_name) OVER (PARTITION BY lower(strip_accents(r.city_name))) AS city, o.order_cost "
        "FROM order_fact o JOIN restaurant_dim r USING (restaurant_id) WHERE o.order_cost IS NOT NULL"
    ).fetchall()
    groups = {}
    for _, city, cost in rows:
        groups.setdefault(city, []).append(cost)
    out = {r["city_name"]: r for r in jobs.approx_cost_quantiles(spark, folder(tables)).collect()}
    assert set(out) == set(groups)
    for city, costs in groups.items():
        costs.sort()
        n = len(costs)
        r = out[city]
        assert r["orders"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r["p50_cost"]), (0.9, r["p90_cost"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, c in enumerate(costs) if c == v]
            assert ranks and min(abs(x - target) for x in ranks) <= tol, (city, q, v)


def test_top_restaurants(spark):
    c = con(folder("sf0.01"))
    counts = dict(
        c.execute("SELECT restaurant_id, count(*) FROM order_fact WHERE restaurant_id IS NOT NULL GROUP BY 1").fetchall()
    )
    total = c.execute("SELECT count(*) FROM order_fact").fetchone()[0]
    got = {r["restaurant_id"]: r["orders"] for r in jobs.approx_top_restaurants(spark, folder("sf0.01")).collect()}
    margin = 0.001 * total
    kth = sorted(counts.values(), reverse=True)[19]
    assert len(got) == min(20, len(counts))
    for rid, est in got.items():
        assert abs(est - counts[rid]) <= margin
    for rid, n in counts.items():
        if n > kth + margin:
            assert rid in got


def test_demand_forecast_is_least_squares_line(spark):
    rows = jobs.weekly_demand_forecast(spark, folder("sf0.01")).collect()
    c = con(folder("sf0.01"))
    hist = c.execute(
        "SELECT min(r.city_name) OVER (PARTITION BY lower(strip_accents(r.city_name))) AS city, o.week_number, count(*) "
        "FROM order_fact o JOIN restaurant_dim r USING (restaurant_id) WHERE o.week_number IS NOT NULL GROUP BY r.city_name, o.week_number"
    ).fetchall()
    series = {}
    for city, week, n in hist:
        series.setdefault(city, {}).setdefault(week, 0)
        series[city][week] += n
    last = max(w for s in series.values() for w in s)
    for r in rows:
        city = series[r["city_name"]]
        pts = [(week, city.get(week, 0)) for week in range(min(city), last + 1)]
        xs, ys = [p[0] for p in pts], [p[1] for p in pts]
        n = len(xs)
        mx, my = sum(xs) / n, sum(ys) / n
        sxx = sum((x - mx) ** 2 for x in xs)
        slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sxx if sxx else 0.0
        expected = max(0.0, my + slope * (r["forecast_week"] - mx))
        assert r["forecast_week"] in (last + 1, last + 2)
        assert abs(r["forecast_orders"] - round(expected, 2)) <= 0.011


def test_city_that_stopped_ordering_is_forecast_downwards(spark):
    # Made-up orders: Doha has 4, 2, 0 and 0 orders in weeks 1 to 4, Dubai one a week under changing spellings.
    restaurants = spark.createDataFrame([(1, "Doha"), (2, "Dubai"), (3, "DUBAI")], "restaurant_id long, city_name string")
    weeks = [(1, 1)] * 4 + [(1, 2)] * 2 + [(2, 1), (3, 2), (2, 3), (3, 4)]
    orders = spark.createDataFrame(weeks, "restaurant_id long, week_number int")
    rows = insights.weekly_demand_forecast(restaurants, orders, horizon=1).collect()
    # Doha: mean 1.5, slope (-1.5 * 4 - 0.5 * 2) / 5 = -1.4, so week 5 would be -2.
    assert sorted(tuple(r) for r in rows) == [("DUBAI", 5, 1.0, 0.0, 4, 1), ("Doha", 5, 0.0, -1.4, 4, 0)]


def test_segments_follow_their_rules(spark):
    rows = jobs.customer_segments(spark, folder("sf0.01")).collect()
    assert rows and {r["segment"] for r in rows} <= {"at_risk", "unhappy", "champion", "loyal", "occasional"}
    for r in rows:
        if r["segment"] == "at_risk":
            assert r["cancellation_rate"] >= 0.5
        if r["segment"] == "unhappy":
            assert r["avg_rating"] is not None and r["avg_rating"] <= 2 and r["cancellation_rate"] < 0.5


def test_risk_model_beats_chance_on_held_out_rows(spark):
    scored = jobs.cancellation_risk_model(spark, folder("sf0.1")).where("split = 'test'").collect()
    pos = [r["cancel_probability"] for r in scored if r["label"] == 1.0]
    neg = [r["cancel_probability"] for r in scored if r["label"] == 0.0]
    assert pos and neg
    # Area under the ROC curve by ranks.
    ranked = sorted([(p, 1) for p in pos] + [(p, 0) for p in neg])
    rank_sum = sum(i + 1 for i, (_, y) in enumerate(ranked) if y == 1)
    auc = (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc > 0.55
