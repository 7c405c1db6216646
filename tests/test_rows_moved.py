"""Loads and audits move no more of a row than they need, and still compare all of its values."""

from __future__ import annotations

import pytest

from tiffin import schemas
from tiffin.operators import audits
from tiffin.plans import churn


def feed_rows(spark, *changes: dict):
    """Made-up feed rows that differ only in the given columns."""
    plain = {f.name: None for f in schemas.FEED_SCHEMA.fields}
    plain |= {"order_id": 1, "restaurant_id": 2, "delivery_id": 3, "customer_id": 4, "week_number": 5, "source_file": "x-w05.csv", "file_row": 1}
    return spark.createDataFrame([tuple((plain | c).values()) for c in changes], schemas.FEED_SCHEMA)


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_drift_of_both_dimensions_takes_one_pass_over_master(spark, tmp_path):
    feed_rows(spark, {"restaurant_name": "New", "customer_name": "Ann"}).write.parquet(f"{tmp_path}/master")
    dims = [
        feed_rows(spark, {"restaurant_name": "Old", "customer_name": "Ann"}).select(*columns)
        for columns in (schemas.CUSTOMER_COLUMNS, schemas.RESTAURANT_COLUMNS)
    ]
    drift = audits.dimension_drift(spark.read.parquet(f"{tmp_path}/master"), *dims)
    assert [tuple(r) for r in drift.collect()] == [("restaurant", 2, "restaurant_name", "Old", "New", 1)]
    assert plan(drift).count("parquet") == 1


def test_churn_reads_the_orders_once(spark, tmp_path):
    orders = [{"order_id": n, "customer_id": n % 5, "week_number": 1 + n % 3} for n in range(30)]
    feed_rows(spark, *orders).write.parquet(f"{tmp_path}/orders")
    rows = spark.read.parquet(f"{tmp_path}/orders")
    risks = churn.customer_churn_risk(rows, rows)
    assert risks.count() == 10 and not any("/orders/" in f for f in risks.inputFiles())
