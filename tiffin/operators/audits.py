"""Data-quality audits of the feed, master and the stored warehouse tables.

The warehouse declares primary keys but the load jobs, not the storage,
enforce them; these audits find what would break them, what the reporting
views' inner joins silently drop, where stored dimensions have drifted from
the feed, and what each extract file brings in.  All are aggregations and
joins on ids, with dimension-side tables small enough for Spark to broadcast
and fact-side work partially aggregated before it shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.rules import net_revenue
from tiffin.operators.staging import file_week
from tiffin.schemas import (
    CUSTOMER_COLUMNS,
    DELIVERY_FACT_COLUMNS,
    FEED_SCHEMA,
    ORDER_FACT_COLUMNS,
    RESTAURANT_COLUMNS,
    STAGING_KEY,
    TEXT_WIDTHS,
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_audit(
    master: DataFrame,
    order_fact: DataFrame,
    delivery_fact: DataFrame,
    customer_dim: DataFrame,
    restaurant_dim: DataFrame,
) -> DataFrame:
    """Keys that would break a primary key: one row per check and id with its variant count.

    Orders and deliveries are checked over master and the stored facts
    together; customers and restaurants only for ids not yet in their
    dimension, since known members are never updated.
    """

    def variants(frames: list[DataFrame], columns: list[str], check: str) -> DataFrame:
        key = columns[0]
        tuples = _union_all([f.select(*columns) for f in frames]).distinct()
        return (
            tuples.groupBy(key)
            .agg(F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") > 1)
            .select(F.lit(check).alias("check"), F.col(key).alias("key_value"), "variants")
        )

    new_customers = master.join(customer_dim.select("customer_id"), "customer_id", "left_anti")
    new_restaurants = master.join(restaurant_dim.select("restaurant_id"), "restaurant_id", "left_anti")
    return _union_all(
        [
            variants([master, order_fact], ORDER_FACT_COLUMNS, "order"),
            variants([master, delivery_fact], DELIVERY_FACT_COLUMNS, "delivery"),
            variants([new_customers], CUSTOMER_COLUMNS, "customer"),
            variants([new_restaurants], RESTAURANT_COLUMNS, "restaurant"),
        ]
    )


def referential_audit(
    order_fact: DataFrame, delivery_fact: DataFrame, customer_dim: DataFrame, restaurant_dim: DataFrame
) -> DataFrame:
    """Fact rows that the reporting views' inner joins drop or mismatch: (check, row_id)."""

    def failed(df: DataFrame, check: str, id_col: str) -> DataFrame:
        return df.select(F.lit(check).alias("check"), F.col(id_col).alias("row_id"))

    orders = order_fact.select("order_id", "customer_id", "restaurant_id", "week_number")
    deliveries = delivery_fact.select("delivery_id", "order_id", "restaurant_id", "week_number")
    customers = customer_dim.select("customer_id")
    restaurants = restaurant_dim.select("restaurant_id")
    # Null ids never match, so an anti-join keeps them, as the check requires.
    matched = deliveries.alias("d").join(orders.alias("o"), F.col("d.order_id") == F.col("o.order_id"))
    return _union_all(
        [
            failed(orders.join(customers, "customer_id", "left_anti"), "order_unknown_customer", "order_id"),
            failed(orders.join(restaurants, "restaurant_id", "left_anti"), "order_unknown_restaurant", "order_id"),
            failed(
                orders.join(deliveries.select("order_id"), "order_id", "left_anti"), "order_without_delivery", "order_id"
            ),
            failed(
                deliveries.join(orders.select("order_id"), "order_id", "left_anti"), "delivery_unknown_order", "delivery_id"
            ),
            failed(
                deliveries.join(restaurants, "restaurant_id", "left_anti"), "delivery_unknown_restaurant", "delivery_id"
            ),
            matched.where(~F.col("d.restaurant_id").eqNullSafe(F.col("o.restaurant_id"))).select(
                F.lit("delivery_restaurant_mismatch").alias("check"), F.col("d.delivery_id").alias("row_id")
            ),
            matched.where(~F.col("d.week_number").eqNullSafe(F.col("o.week_number"))).select(
                F.lit("delivery_week_mismatch").alias("check"), F.col("d.delivery_id").alias("row_id")
            ),
        ]
    )


def _members(entity: str, columns: list[str]) -> Column:
    """One dimension's member in a row: its id and its attributes as texts."""
    values = F.array(*[F.col(c).cast("string") for c in columns[1:]])
    return F.struct(F.lit(entity).alias("entity"), F.col(columns[0]).alias("entity_id"), values.alias("attributes"))


def dimension_drift(master: DataFrame, customer_dim: DataFrame, restaurant_dim: DataFrame) -> DataFrame:
    restaurant = ["restaurant_id", "restaurant_name", "city_name", "country_cd", "address", "locality", "cuisines"]
    dimensions = {"customer": (customer_dim, CUSTOMER_COLUMNS), "restaurant": (restaurant_dim, restaurant)}
    # Both members of a master row come from one pass, and equal ones collapse before anything else.
    members = master.select(F.inline(F.array(*[_members(name, columns) for name, (_, columns) in dimensions.items()])))
    variants = members.groupBy("entity", "entity_id", "attributes").agg(F.count(F.lit(1)).alias("_rows"))
    stored = _union_all(
        [
            dim.select(_members(name, columns).alias("_member"), F.array(*map(F.lit, columns[1:])).alias("column_name"))
            .select("_member.*", "column_name")
            .withColumnRenamed("attributes", "stored_value")
            for name, (dim, columns) in dimensions.items()
        ]
    )
    cells = variants.withColumnRenamed("attributes", "master_value").join(stored, ["entity", "entity_id"]).select(
        "entity", "entity_id", "_rows", F.inline(F.arrays_zip("column_name", "stored_value", "master_value"))
    )
    differing = cells.where(~F.col("stored_value").eqNullSafe(F.col("master_value")))
    return differing.groupBy("entity", "entity_id", "column_name", "stored_value", "master_value").agg(
        F.sum("_rows").alias("rows")
    )


def extract_quality_report(feed: DataFrame) -> DataFrame:
    """Profile of each staged extract file: repeats, nulls, unknown statuses, late rows, long text.

    Counts run over all rows of a file, repeats included.  The distinct counts
    are separate aggregations joined on the file name, so no aggregate has to
    hold a file's rows.
    """
    too_long = reduce(
        lambda a, b: a | b, [F.coalesce(F.char_length(c) > w, F.lit(False)) for c, w in TEXT_WIDTHS.items()]
    )
    status = F.col("delivery_status")
    counts = feed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("star_rating").isNull()).alias("null_stars"),
        F.count_if(F.col("delivery_emp_id").isNull()).alias("null_courier"),
        F.count_if(status.isNull() | ~status.between(1, 4)).alias("unknown_status"),
        F.count_if(F.col("week_number") != file_week("source_file")).alias("late_rows"),
        F.count_if(too_long).alias("too_long"),
        F.count_if(status.between(1, 3) & (F.col("order_cost") < F.col("discount"))).alias("negative_revenue"),
    )
    all_columns = [f.name for f in FEED_SCHEMA.fields]
    distinct_rows = feed.select(*all_columns).distinct().groupBy("source_file").agg(
        F.count(F.lit(1)).alias("distinct_rows")
    )
    distinct_keys = feed.select("source_file", *STAGING_KEY).distinct().groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_keys")
    )
    return (
        counts.join(distinct_rows, "source_file")
        .join(distinct_keys, "source_file")
        .select(
            "source_file",
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("_keys")).alias("repeated_keys"),
            "null_stars",
            "null_courier",
            "unknown_status",
            "late_rows",
            "too_long",
            "negative_revenue",
        )
    )


def late_row_summary(master_by_file_week: DataFrame) -> DataFrame:
    """Late master rows by the week they belong to and the week of the file that carried them."""
    late = master_by_file_week.where(F.col("week_number") != F.col("file_week"))
    return late.groupBy("file_week", "week_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(net_revenue("order_cost", "discount", "delivery_status")).alias("revenue"),
    )


def revenue_reconciliation(order_rows: DataFrame, master: DataFrame) -> DataFrame:
    """Weekly revenue from the fact path next to revenue from master, and their difference."""
    revenue = F.sum(net_revenue("order_cost", "discount", "delivery_status"))
    facts = order_rows.groupBy("week_number").agg(revenue.alias("fact_revenue"))
    from_master = master.groupBy("week_number").agg(revenue.alias("master_revenue"))
    joined = facts.join(from_master, facts["week_number"].eqNullSafe(from_master["week_number"]), "full_outer")
    return joined.select(
        F.coalesce(facts["week_number"], from_master["week_number"]).alias("week_number"),
        "fact_revenue",
        "master_revenue",
        (F.coalesce(F.col("master_revenue"), F.lit(0)) - F.coalesce(F.col("fact_revenue"), F.lit(0))).alias(
            "difference"
        ),
    )

