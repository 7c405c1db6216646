"""The five reporting views: orders joined to customers, restaurants and deliveries.

All are inner equi-joins, so rows without a match drop out.  None forces a
join strategy: the dimensions are broadcast when Spark's size estimate (or the
runtime size, under adaptive execution) is below the broadcast threshold, and
otherwise joined by shuffle, with adaptive skew handling splitting the hot
restaurant's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.functions.names import same_name

ORDER_DELIVERY_COLUMNS = [
    "order_id",
    "customer_id",
    "restaurant_id",
    "delivery_emp_id",
    "order_cost",
    "discount",
    "week_number",
    "delivery_id",
    "delivery_status",
    "star_rating",
]


def customer_orders(customer_dim: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Each order with its known customer's name and country."""
    customers = customer_dim.select("customer_id", "customer_name", "country_cd")
    return order_fact.join(customers, "customer_id", "inner").select(
        "customer_id",
        "customer_name",
        "country_cd",
        "order_id",
        "restaurant_id",
        "order_cost",
        "order_items",
        "discount",
        "week_number",
    )


def restaurant_orders(restaurant_dim: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Each order with its known restaurant's name, place, cuisines and rating."""
    restaurants = restaurant_dim.select(
        "restaurant_id", "restaurant_name", "city_name", "country_cd", "cuisines", "restaurant_rating"
    )
    return order_fact.join(restaurants, "restaurant_id", "inner").select(
        "restaurant_name",
        "city_name",
        "country_cd",
        "cuisines",
        "restaurant_rating",
        "order_id",
        "customer_id",
        "restaurant_id",
        "order_cost",
        "order_items",
        "discount",
        "week_number",
    )


def order_deliveries(order_fact: DataFrame, delivery_fact: DataFrame) -> DataFrame:
    """Order rows: one per (order, delivery) pair, week and courier from the order.

    An order with two deliveries gives two rows; orders without a delivery and
    deliveries without an order drop out.
    """
    deliveries = delivery_fact.select("order_id", "delivery_id", "delivery_status", "star_rating")
    orders = order_fact.select(
        "order_id", "customer_id", "restaurant_id", "delivery_emp_id", "order_cost", "discount", "week_number"
    )
    return orders.join(deliveries, "order_id", "inner").select(*ORDER_DELIVERY_COLUMNS)


def restaurant_deliveries(restaurant_dim: DataFrame, delivery_fact: DataFrame) -> DataFrame:
    """Each delivery with its known restaurant's name, place and rating."""
    restaurants = restaurant_dim.select(
        "restaurant_id", "restaurant_name", "city_name", "country_cd", "restaurant_rating"
    )
    return delivery_fact.join(restaurants, "restaurant_id", "inner").select(
        "restaurant_id",
        "restaurant_name",
        "city_name",
        "country_cd",
        "restaurant_rating",
        "delivery_id",
        "delivery_emp_id",
        "order_id",
        "delivery_status",
        "star_rating",
        "week_number",
    )


def city_orders(order_fact: DataFrame, restaurant_dim: DataFrame, city: str = "Dubai") -> DataFrame:
    """Orders placed with restaurants of one city, matched ignoring case and accents.

    The city filter runs on the restaurant dimension before the join, so only
    the matching restaurant ids meet the orders.
    """
    restaurants = restaurant_dim.where(same_name("city_name", city)).select("restaurant_id", "city_name")
    return order_fact.join(restaurants, "restaurant_id", "inner").select(
        "order_id",
        "delivery_emp_id",
        "customer_id",
        "restaurant_id",
        "order_cost",
        "order_items",
        "discount",
        "week_number",
        "city_name",
    )


def publish(spark, views: dict[str, DataFrame]) -> None:
    """Register views under their names for SQL users."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def register_sql(spark, source) -> list[str]:
    """Register the stored tables, master and the five views for SQL, with the rule functions.

    ``source`` is the folder of the stored tables or a loaded warehouse.  After this, reports can be
    written in ``spark.sql`` against ``order_fact``, ``delivery_fact``, ``customer_dim``,
    ``restaurant_dim``, ``master``, ``customer_orders``, ``restaurant_orders``, ``order_deliveries``,
    ``restaurant_deliveries`` and ``city_orders``, using ``net_revenue``, ``status_label`` and ``cost_band``.
    A folder also gives ``order_feed`` and ``extract_lines``, a warehouse ``staging`` and ``quarantine``.  Returns
    the names registered.  Views are lazy, but a warehouse's show the rows stored at this moment: register again
    after a load.
    """
    from tiffin.functions.rules import register_sql_functions
    from tiffin.sources.tables import Warehouse, open_tables

    tables = open_tables(spark, source)
    own = ["order_feed", "extract_lines"] if isinstance(tables, Warehouse) else ["staging", "quarantine"]
    named = {name: tables.table(name) for name in ["customer_dim", "restaurant_dim", "order_fact", "delivery_fact", *own]}
    named["master"] = tables.master
    named["customer_orders"] = customer_orders(named["customer_dim"], named["order_fact"])
    named["restaurant_orders"] = restaurant_orders(named["restaurant_dim"], named["order_fact"])
    named["order_deliveries"] = order_deliveries(named["order_fact"], named["delivery_fact"])
    named["restaurant_deliveries"] = restaurant_deliveries(named["restaurant_dim"], named["delivery_fact"])
    named["city_orders"] = city_orders(named["order_fact"], named["restaurant_dim"])
    publish(spark, named)
    register_sql_functions(spark)
    return sorted(named)
