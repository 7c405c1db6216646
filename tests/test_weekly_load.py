"""The weekly load against a plain-Python run of the same load rules."""

from __future__ import annotations

import pytest

from tests.plain_warehouse import files_of, load_order, loaded, rows
from tiffin import jobs
from tiffin.schemas import ORDER_FACT_SCHEMA


def test_weekly_load_matches_plain_run(spark, sf001):
    got = {r["table_name"]: r["row_count"] for r in jobs.weekly_load(spark, sf001).collect()}
    assert got == loaded(sf001, [4, 5, 6, 7, 8]).counts()


def test_dimension_loads_add_up(spark, sf001):
    found = jobs.dimension_load_audit(spark, sf001, (4, 5, 6)).collect()
    files = files_of(rows(sf001, "order_feed"))
    expected = []
    for week in (4, 5, 6):
        before, after = loaded(sf001, range(4, week)), loaded(sf001, range(4, week + 1))
        for entity in ("customer", "restaurant"):
            held = {r[f"{entity}_id"] for f in files for r in files[f] if load_order(f)[0] == week}
            known, stored = (w.tables[f"{entity}_dim"].keys() for w in (before, after))
            inserted = (held & stored) - known
            expected.append((week, entity, len(held), len(held & known), len(inserted), len(held - stored), len(stored)))
    assert sorted(tuple(r) for r in found) == expected


def order(week, order_id, cost, discount, status, city="Dubai", restaurant=12, email="ann@example.com"):
    # Made-up extract row.
    return (
        week, 1001, "Ann Lee", "AE", email, order_id, cost, 2, discount, 77, 7000 + order_id, 5, status,
        restaurant, "Blue Bowl", city, "1 Main St", "Marina", None, None, "Thai", None,
    )
