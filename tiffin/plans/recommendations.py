"""Restaurants that customers may like, learned from who ordered where and how often.

Two restaurants of a city are similar if the same customers order from both.  A customer's
suggestions are the restaurants most similar to their own ones, then the city's most
visited ones, so that everybody gets suggestions.

Visits are weighed in whole numbers and similarities kept in whole millionths, so a rerun
gives the same suggestions however Spark orders its sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.names import with_name_group

# A customer's taste in a city is told by at most this many restaurants, those most ordered from. Work
# per customer then grows with the restaurants they tried, not with the square of their number.
FAVOURITES = 50


def visits(order_fact: DataFrame, restaurant_dim: DataFrame) -> DataFrame:
    """Who ordered where: (customer_id, city, restaurant_id, weight, place), one row per customer and restaurant.

    The weight grows with the logarithm of the orders: 1, 2 from two orders, 3 from four.  ``place`` ranks
    the customer's restaurants of a city by it.  Restaurants without a city are left out.
    """
    cities = with_name_group(restaurant_dim.select("restaurant_id", "city_name"), "city_name", "city")
    orders = order_fact.where("customer_id IS NOT NULL").groupBy("customer_id", "restaurant_id").agg(F.count("*").alias("n"))
    favourite = Window.partitionBy("customer_id", "city").orderBy(F.desc("weight"), "restaurant_id")
    return (
        orders.join(cities.where("city IS NOT NULL"), "restaurant_id")
        .select("customer_id", "city", "restaurant_id", (F.floor(F.log2("n")) + 1).alias("weight"))
        .withColumn("place", F.row_number().over(favourite))
    )


def similar_restaurants(visited: DataFrame) -> DataFrame:
    """Per restaurant the others of its city that share customers, most similar first: (restaurant_id, similar).

    The similarity is the cosine between the restaurants' weights over all customers.
    """
    length = visited.groupBy("restaurant_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("square"))
    favourites = visited.where(F.col("place") <= FAVOURITES).select(
        "customer_id", "city", F.col("restaurant_id").alias("liked"), F.col("weight").alias("liking")
    )
    shared = (
        favourites.join(visited, ["customer_id", "city"])
        .where("liked != restaurant_id")
        .groupBy("liked", "restaurant_id")
        .agg(F.sum(F.col("liking") * F.col("weight")).alias("shared"))
    )
    by_length = shared.join(length, "restaurant_id").join(
        length.select(F.col("restaurant_id").alias("liked"), F.col("square").alias("liked_square")), "liked"
    )
    cosine = F.floor(1_000_000 * F.col("shared") / F.sqrt(F.col("square").cast("double") * F.col("liked_square")))
    ranked = F.struct((-cosine).alias("distance"), F.col("restaurant_id").alias("candidate"))
    return by_length.groupBy(F.col("liked").alias("restaurant_id")).agg(
        F.array_sort(F.collect_list(ranked)).alias("similar")
    )


def restaurant_recommendations(order_fact: DataFrame, restaurant_dim: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best untried restaurants for every customer: (customer_id, rank, restaurant_id, score).

    Candidates lie in a city where the customer has ordered, have orders themselves and are new to the
    customer, who gets all of them if there are fewer than ``k``.  Lists are cut where they hold ``k`` untried
    entries for certain: after ``k`` more than the customer has tried.
    """
    visited = visits(order_fact, restaurant_dim)
    tried = visited.groupBy("customer_id", "city").agg(F.count("*").cast("int").alias("tried"))
    popular = visited.groupBy("city", "restaurant_id").agg(F.count("*").alias("customers"))
    by_city = popular.groupBy("city").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("customers")).alias("order"), F.col("restaurant_id").alias("candidate")))).alias("popular")
    )
    likely = (
        visited.where(F.col("place") <= FAVOURITES)
        .join(tried, ["customer_id", "city"])
        .join(similar_restaurants(visited), "restaurant_id")
        .select("customer_id", "weight", F.explode(F.slice("similar", F.lit(1), F.col("tried") + k)).alias("s"))
        .select("customer_id", "s.candidate", (-F.col("weight") * F.col("s.distance")).alias("likeness"))
    )
    visible = tried.join(by_city, "city").select(
        "customer_id", F.explode(F.slice("popular", F.lit(1), F.col("tried") + k)).alias("p")
    )
    candidates = likely.union(visible.select("customer_id", "p.candidate", F.lit(0))).groupBy("customer_id", "candidate")
    known = visited.select("customer_id", F.col("restaurant_id").alias("candidate"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("likeness"), F.desc("customers"), "restaurant_id")
    return (
        candidates.agg(F.sum("likeness").alias("likeness"))
        .join(known, ["customer_id", "candidate"], "left_anti")
        .withColumnRenamed("candidate", "restaurant_id")
        .join(popular.select("restaurant_id", "customers"), "restaurant_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("customer_id", "rank", "restaurant_id", (F.col("likeness") / 1_000_000).alias("score"))
    )
