"""Approximate figures from mergeable sketches.

Each estimate is a sketch built per task and merged after the shuffle, so the
shuffle carries one small sketch per task and group instead of the distinct
values or the rows themselves.  Sketch sizes are fixed by their parameters,
not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.names import with_name_group

# HLL sketch size: 2^16 registers keeps every count below ~6000 exact and the
# relative standard error near 0.4% beyond.
HLL_LG_K = 16
# Rank accuracy of the quantile sketch: rank error at most 1/ACCURACY of the group.
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch; counts are off by at most about
# 3.5 / TOP_K_TRACKED of all rows.
TOP_K_TRACKED = 10_000


def approx_active_customers(restaurant_dim: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Estimated distinct customers with an order at a known restaurant."""
    known = order_fact.join(restaurant_dim.select("restaurant_id"), "restaurant_id", "left_semi")
    return known.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)), F.lit(0))
        .cast("bigint")
        .alias("total_customers")
    )


def approx_cost_quantiles(restaurant_dim: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Orders and approximate median and 90th percentile of order cost per city."""
    restaurants = with_name_group(restaurant_dim.select("restaurant_id", "city_name"), "city_name", "_city")
    costs = order_fact.where(F.col("order_cost").isNotNull()).join(restaurants, "restaurant_id")
    q = F.percentile_approx("order_cost", [0.5, 0.9], QUANTILE_ACCURACY)
    cities = costs.groupBy("_city").agg(
        F.min("city_name").alias("city_name"), F.count(F.lit(1)).alias("orders"), q.alias("_q")
    )
    return cities.select(
        "city_name",
        "orders",
        F.col("_q")[0].cast("int").alias("p50_cost"),
        F.col("_q")[1].cast("int").alias("p90_cost"),
    )


def approx_top_restaurants(order_fact: DataFrame, k: int = 20) -> DataFrame:
    """Up to ``k`` restaurants with the most orders, with estimated counts."""
    top = order_fact.where(F.col("restaurant_id").isNotNull()).agg(
        F.call_function("approx_top_k", F.col("restaurant_id"), F.lit(k), F.lit(TOP_K_TRACKED)).alias("_top")
    )
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").cast("bigint").alias("restaurant_id"), F.col("_t.count").cast("bigint").alias("orders")
    )
