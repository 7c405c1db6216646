"""Ten hand-made order rows with results worked out by hand.

The rows are made up for the test: one country, restaurant 1 in Dubai
(locality A, rated 3.0), restaurants 2 and 3 in Sharjah (locality B, rated 3.9
and 4.0), and no week 3.  Each delivery id is 100 + the order id.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from tiffin import jobs, schemas

# order_id, week, customer, restaurant, courier, cost, discount, status, stars
ROWS = [
    (1, 1, 1, 1, 1, 70, 14, 1, 5),
    (2, 1, 1, 2, 1, 71, 15, 2, 4),
    (3, 1, 1, 1, 2, 120, 18, 4, 1),
    (4, 1, 2, 3, 2, 121, 19, 3, 3),
    (5, 2, 2, 3, 1, 100, 21, 4, 3),
    (6, 2, 3, 2, 1, 90, 22, 4, 2),
    (7, 4, 3, 1, 2, 200, 25, 1, 5),
    (8, 4, 4, 2, 2, 20, 22, 2, None),
    (9, 4, 4, 3, 1, 150, 23, 9, 4),
    (10, 5, 4, 3, 1, 80, 24, 9, 5),
]
RESTAURANTS = {
    1: ("Kitchen One", "Dubai", "A", Decimal("3.0")),
    2: ("Kitchen Two", "Sharjah", "B", Decimal("3.9")),
    3: ("Kitchen Three", "Sharjah", "B", Decimal("4.0")),
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    feed, orders, deliveries = [], [], []
    for oid, week, cust, rest, courier, cost, disc, status, stars in ROWS:
        name, city, locality, rating = RESTAURANTS[rest]
        feed.append(
            (week, cust, f"Customer {cust}", "UAE", f"c{cust}@example.com", oid, cost, 1, disc, courier, 100 + oid,
             stars, status, rest, name, city, f"{rest} Main Street", locality, Decimal("55.1"), Decimal("25.2"),
             "Grill", rating, f"extract-w{week:02d}-b000.csv", oid + 1)
        )
        orders.append((oid, courier, cust, rest, cost, 1, disc, week))
        deliveries.append((100 + oid, courier, oid, status, rest, stars, week))
    customers = [(c, f"Customer {c}", f"c{c}@example.com", "UAE") for c in range(1, 5)]
    restaurants = [
        (r, n, city, "UAE", f"{r} Main Street", loc, Decimal("25.2"), Decimal("55.1"), "Grill", rating)
        for r, (n, city, loc, rating) in RESTAURANTS.items()
    ]
    for name, rows, schema in [
        ("order_feed", feed, schemas.FEED_SCHEMA),
        ("order_fact", orders, schemas.ORDER_FACT_SCHEMA),
        ("delivery_fact", deliveries, schemas.DELIVERY_FACT_SCHEMA),
        ("customer_dim", customers, schemas.CUSTOMER_SCHEMA),
        ("restaurant_dim", restaurants, schemas.RESTAURANT_SCHEMA),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_bands(spark, golden):
    cost = by_key(jobs.order_cost_bands(spark, golden), "order_id")
    assert [cost[i]["cost_band"] for i in (1, 2, 3, 4)] == ["Low", "Medium", "Medium", "High"]
    disc = by_key(jobs.discount_bands(spark, golden), "order_id")
    assert [disc[i]["discount_band"] for i in range(1, 7)] == [None, "LOW", "LOW", "Medium", "Medium", "HIGH"]


def test_city_orders(spark, golden):
    assert sorted(r["order_id"] for r in jobs.city_orders(spark, golden).collect()) == [1, 3, 7]


def test_weekly_revenue_share_and_growth(spark, golden):
    rev = {r["week_number"]: r["revenue"] for r in jobs.weekly_revenue(spark, golden).collect()}
    assert rev == {1: 214, 2: 0, 4: 173, 5: None}
    share = {r["week_number"]: r["pct_weekly_revenue"] for r in jobs.weekly_revenue_share(spark, golden).collect()}
    assert share == {1: 55.2972, 2: 0.0, 4: 44.7028, 5: None}
    growth = by_key(jobs.weekly_revenue_growth(spark, golden), "week_number")
    assert [growth[w]["previous_revenue"] for w in (1, 2, 4, 5)] == [None, 214, 0, 173]
    assert [growth[w]["week_over_week_revenue_pct"] for w in (1, 2, 4, 5)] == [None, -100.0, None, None]
    assert [tuple(r) for r in jobs.top_revenue_week(spark, golden).collect()] == [(1, 214)]


def test_customer_reports(spark, golden):
    rate = jobs.customer_cancellation_rate(spark, golden).collect()
    assert {r["customer_id"]: r["cancellation_rate_percent"] for r in rate} == {1: 33.0, 2: 50.0, 3: 50.0, 4: 0.0}
    assert [r["customer_id"] for r in rate] == [2, 3, 1, 4]
    avg = jobs.customer_avg_rating(spark, golden).collect()
    assert {r["customer_id"]: r["avg_rating"] for r in avg} == {1: 3.3333, 2: 3.0, 3: 3.5, 4: 4.5}
    assert [r["customer_id"] for r in avg] == [4, 3, 1, 2]
    assert [r["customer_id"] for r in jobs.dissatisfied_customers(spark, golden).collect()] == [2]


def test_discount_rating_mix(spark, golden):
    got = {r["rating_bucket"]: (r["cnt"], r["ratio"]) for r in jobs.discount_rating_mix(spark, golden).collect()}
    assert got == {"LOW": (1, 0.2), "MEDIUM": (1, 0.2), "HIGH": (2, 0.4), None: (0, 0.0)}


def test_counting_choices(spark, golden):
    assert jobs.country_customer_count(spark, golden).collect()[0]["no_of_customers"] == 10
    assert jobs.country_customer_count(spark, golden, distinct=True).collect()[0]["no_of_customers"] == 4
    assert jobs.overworked_couriers(spark, golden, threshold=1).collect()[0][0] == 4
    assert jobs.overworked_couriers(spark, golden, threshold=1, distinct=True).collect()[0][0] == 2
    assert jobs.overworked_couriers(spark, golden).collect()[0][0] == 0
    assert [tuple(r) for r in jobs.locality_courier_count(spark, golden).collect()] == [("B", 7), ("A", 3)]


def test_place_and_headline_reports(spark, golden):
    rev = {r["restaurant_id"]: r["revenue"] for r in jobs.restaurant_revenue(spark, golden).collect()}
    assert rev == {1: 231, 2: 54, 3: 102}
    bands = {r["rating_bucket"]: r["rate_of_cancellation"] for r in jobs.rating_band_cancellations(spark, golden).collect()}
    assert bands == {"low": 0.3333, "medium": 0.3333, "high": 0.25}
    assert jobs.total_revenue(spark, golden).collect()[0][0] == 387
    assert jobs.active_customers(spark, golden).collect()[0][0] == 4
    assert jobs.overall_cancellation_rate(spark, golden).collect()[0][0] == 30.0
    assert jobs.overall_avg_rating(spark, golden).collect()[0][0] == 3.56
    summary = jobs.executive_summary(spark, golden).collect()[0]
    assert tuple(summary) == (387, 4, 30.0, 3.56, 1)
