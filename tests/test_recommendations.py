"""Restaurant recommendations: rules for candidates on whole tables, taste on made-up groups."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from tests.compare import duckdb_rows
from tiffin import jobs
from tiffin.plans.recommendations import restaurant_recommendations

CANDIDATES = """
WITH places AS (SELECT restaurant_id, lower(strip_accents(city_name)) AS city FROM restaurant_dim),
visits AS (SELECT DISTINCT o.customer_id, o.restaurant_id, p.city FROM order_fact o JOIN places p ON o.restaurant_id = p.restaurant_id
  WHERE o.customer_id IS NOT NULL AND p.city IS NOT NULL)
SELECT DISTINCT a.customer_id, b.restaurant_id FROM (SELECT DISTINCT customer_id, city FROM visits) a
JOIN (SELECT DISTINCT restaurant_id, city FROM visits) b ON a.city = b.city
WHERE (a.customer_id, b.restaurant_id) NOT IN (SELECT (customer_id, restaurant_id) FROM visits)
"""


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("k", [5, 40])
def test_every_customer_gets_k_candidates(spark, tables, k):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    candidates = defaultdict(set)
    for customer, restaurant in duckdb_rows(folder, CANDIDATES)[1]:
        candidates[customer].add(restaurant)
    found = defaultdict(list)
    for r in jobs.restaurant_recommendations(spark, folder, k).orderBy("customer_id", "rank").collect():
        found[r.customer_id].append((r.rank, r.restaurant_id, r.score))
    assert found.keys() == candidates.keys()
    for customer, rows in found.items():
        assert [r[0] for r in rows] == list(range(1, min(k, len(candidates[customer])) + 1))
        assert len({r[1] for r in rows}) == len(rows) and {r[1] for r in rows} <= candidates[customer]
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))


def test_suggestions_follow_the_own_group(spark):
    # Made-up city: a small and a large group of customers order from separate restaurants, all from restaurant 99.
    pick = random.Random(2)
    groups = {0: range(10, 22), 1: range(30, 42)}
    orders, group_of = [], {}
    for customer in range(200):
        group_of[customer] = group = int(customer >= 40)
        for restaurant in [99, *pick.sample(list(groups[group]), 4)]:
            orders += [(customer, restaurant)] * pick.randint(1, 5)
    orders.append((None, 10))
    cities = ["Dubai", "DUBAI", "Dubái"]
    places = [(r, cities[r % 3]) for r in [99, *groups[0], *groups[1]]] + [(50, "Doha"), (51, None)]
    found = restaurant_recommendations(
        spark.createDataFrame(orders, "customer_id long, restaurant_id long"),
        spark.createDataFrame(places, "restaurant_id long, city_name string"),
    ).collect()
    assert len(found) == 200 * 5
    own = sum(r.restaurant_id in groups[group_of[r.customer_id]] for r in found)
    assert own > 0.95 * len(found)
