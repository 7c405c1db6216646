"""The rules of the courier plan on whole tables, and the churn model against the plain count of earlier orders."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tests.compare import duckdb_rows
from tiffin import jobs
from tiffin.plans.churn import customer_churn_risk

PLACED = """
SELECT d.delivery_id, o.order_id, o.week_number, o.delivery_emp_id, lower(strip_accents(r.city_name)), lower(strip_accents(r.locality))
FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id LEFT JOIN restaurant_dim r ON o.restaurant_id = r.restaurant_id
"""
ACTIVE = """
SELECT customer_id, week_number, order_id FROM order_fact WHERE customer_id IS NOT NULL AND week_number IS NOT NULL
UNION SELECT customer_id, week_number, order_id FROM order_feed WHERE customer_id IS NOT NULL AND week_number IS NOT NULL
"""


@pytest.mark.parametrize("tables,threshold", [("sf0.01", 20), ("sf0.01", 60), ("odd", 30), ("sf0.1", 150)])
def test_plan_keeps_the_rules_and_is_complete(spark, tables, threshold):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    rows = {r[0]: r[1:] for r in duckdb_rows(folder, PLACED)[1]}
    plan = {r.delivery_id: r for r in jobs.courier_rebalancing(spark, folder, threshold).collect()}
    assert plan.keys() == rows.keys()
    load, planned, works = defaultdict(int), defaultdict(int), defaultdict(set)
    for order, week, courier, city, area in rows.values():
        load[week, courier] += 1
        works[week, city, area].add(courier)
    moved, left = 0, set()
    for delivery, (order, week, courier, city, area) in rows.items():
        r = plan[delivery]
        assert (r.order_id, r.week_number, r.delivery_emp_id) == (order, week, courier)
        planned[week, r.planned_emp_id] += 1
        if None in (week, courier, city, area):
            assert r.planned_emp_id == courier
        elif r.planned_emp_id != courier:
            moved += 1
            assert load[week, courier] > threshold > load[week, r.planned_emp_id]
            assert r.planned_emp_id in works[week, city, area]
        else:
            left.add((week, courier, city, area))
    assert moved > 0
    for (week, courier), n in load.items():
        if courier is not None and week is not None:
            assert min(n, threshold) <= planned[week, courier] <= max(n, threshold)
    for week, courier, city, area in left:
        if load[week, courier] > threshold and planned[week, courier] > threshold:
            assert all(
                load[week, c] > threshold or planned[week, c] >= threshold for c in works[week, city, area] if c is not None
            )


def area_under_curve(scores, stayed_away):
    """Share of pairs of one who stayed away and one who ordered in which the former scores higher; ties count half."""
    by_score = defaultdict(lambda: [0, 0])
    for score, away in zip(scores, stayed_away):
        by_score[score][away] += 1
    below = won = 0
    for _, (ordered, away) in sorted(by_score.items()):
        won += away * (below + ordered / 2)
        below += ordered
    return won / (below * sum(stayed_away))


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_churn_risk_tells_who_stays_away(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    active = duckdb_rows(folder, ACTIVE)[1]
    last = max(week for _, week, _ in active)
    earlier, ordered = defaultdict(set), {c for c, week, _ in active if week == last}
    for customer, week, order in active:
        if week < last:
            earlier[customer].add(order)
    found = jobs.customer_churn_risk(spark, folder).collect()
    scored = {r.customer_id: r for r in found if r.week_number == last}
    following = {r.customer_id: r for r in found if r.week_number == last + 1}
    assert len(scored) + len(following) == len(found)
    assert scored.keys() == earlier.keys() and following.keys() == {c for c, _, _ in active}
    assert all(0 <= r.churn_risk <= 1 for r in found)
    assert all(r.ordered == (c in ordered) for c, r in scored.items()) and all(r.ordered is None for r in following.values())
    away = [c not in ordered for c in scored]
    risk = [scored[c].churn_risk for c in scored]
    assert area_under_curve(risk, away) >= area_under_curve([-len(earlier[c]) for c in scored], away) - 0.02
    assert abs(sum(risk) / len(risk) - sum(away) / len(away)) < 0.1


def test_churn_risk_without_anything_to_learn_from(spark):
    # Made-up orders: two weeks, so nobody could stay away before the last one.
    schema = "customer_id long, week_number int, order_id long"
    orders = spark.createDataFrame([(1, 1, 10), (2, 1, 11), (1, 2, 12), (None, 2, 13), (3, None, 14)], schema)
    found = {(r.customer_id, r.week_number): r for r in customer_churn_risk(orders, orders.limit(0)).collect()}
    assert found.keys() == {(1, 2), (2, 2), (1, 3), (2, 3)}
    assert found[1, 2].churn_risk == found[2, 2].churn_risk == 0.5
    assert found[1, 2].ordered and not found[2, 2].ordered and found[1, 3].ordered is None
    assert customer_churn_risk(orders.limit(0), orders.limit(0)).collect() == []
