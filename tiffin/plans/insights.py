"""Planning analyses: customer segments, demand forecasts and cancellation risk.

These answer the questions the reports raise - who the valuable and the
unhappy customers are, how much volume each city will see, and which orders
are likely to be cancelled - with aggregates and MLlib, all distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.exact import ratio
from tiffin.functions.names import canonical_spelling, with_name_group
from tiffin.functions.rules import is_cancelled, net_revenue

# Features that city and restaurant names are hashed into.
HASHED_PLACES = 4096


def customer_segments(order_rows: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Segment known customers by order frequency, spend, cancellations and ratings.

    Thresholds are population quantiles of the per-customer figures, computed
    once as scalar aggregates over the per-customer table.  Segments, first
    match wins: ``at_risk`` (half or more of deliveries cancelled),
    ``unhappy`` (mean rating at most 2), ``champion`` (orders and revenue both
    in the top quarter), ``loyal`` (orders at or above the median),
    ``occasional`` (the rest).
    """
    rows = order_rows.join(customer_dim.select("customer_id", "customer_name"), "customer_id")
    per_customer = rows.groupBy("customer_id", "customer_name").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(net_revenue("order_cost", "discount", "delivery_status")).alias("revenue"),
        F.count_if(is_cancelled("delivery_status")).alias("cancellations"),
        F.sum("star_rating").alias("_stars"),
        F.count("star_rating").alias("_rated"),
    )
    orders_q = per_customer.agg(F.percentile_approx("orders", [0.5, 0.75], 10_000)).scalar()
    revenue_q = per_customer.agg(F.percentile_approx("revenue", 0.75, 10_000)).scalar()
    cancel_rate = ratio("cancellations", "deliveries", 4)
    avg_rating = ratio("_stars", "_rated", 4)
    segment = (
        F.when(F.col("cancellations") * 2 >= F.col("deliveries"), "at_risk")
        .when((F.col("_rated") > 0) & (F.col("_stars") <= 2 * F.col("_rated")), "unhappy")
        .when((F.col("orders") >= orders_q[1]) & (F.col("revenue") >= revenue_q), "champion")
        .when(F.col("orders") >= orders_q[0], "loyal")
        .otherwise("occasional")
    )
    return per_customer.select(
        "customer_id",
        "customer_name",
        "orders",
        "revenue",
        "cancellations",
        cancel_rate.alias("cancellation_rate"),
        avg_rating.alias("avg_rating"),
        segment.alias("segment"),
    )


def weekly_demand_forecast(restaurant_dim: DataFrame, order_fact: DataFrame, horizon: int = 2) -> DataFrame:
    """Forecast each city's weekly order volume for the ``horizon`` weeks after the last week.

    A least-squares line through the city's weekly order counts, from its first week to the last
    week of any city.  A week without orders counts as 0, so the sums over weeks follow from the
    first and last week, and the fit is one aggregation.  Forecasts are floored at zero; a city
    with one week of history is forecast flat.
    """
    per_restaurant = (
        order_fact.where(F.col("week_number").isNotNull())
        .groupBy("restaurant_id", "week_number")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    restaurants = with_name_group(restaurant_dim.select("restaurant_id", "city_name"), "city_name", "_city")
    rows = per_restaurant.join(restaurants, "restaurant_id")
    last_week = rows.agg(F.max("week_number")).scalar()
    # Weeks are counted from the last one (0, -1, ...), which keeps the sums small.
    fit = (
        rows.withColumn("_x", F.col("week_number") - last_week)
        .groupBy("_city")
        .agg(
            F.min("city_name").alias("city_name"),
            (1 - F.min("_x")).cast("bigint").alias("history_weeks"),
            F.sum("orders").cast("double").alias("_sy"),
            F.sum(F.col("_x") * F.col("orders")).cast("double").alias("_sxy"),
            F.sum(F.when(F.col("_x") == 0, F.col("orders")).otherwise(0)).alias("last_week_orders"),
        )
    )
    n = F.col("history_weeks").cast("double")
    mean_x = (1 - n) / 2
    spread = n * (n * n - 1) / 12
    slope = F.when(n > 1, (F.col("_sxy") - mean_x * F.col("_sy")) / spread).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn("intercept", F.col("_sy") / n - F.col("slope") * mean_x)
    weeks = F.explode(F.sequence(last_week + 1, last_week + horizon)).alias("forecast_week")
    out = fit.select("city_name", "history_weeks", "last_week_orders", "slope", "intercept", weeks)
    forecast = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * (F.col("forecast_week") - last_week))
    return out.select(
        "city_name",
        "forecast_week",
        F.round(forecast, 2).alias("forecast_orders"),
        F.round("slope", 4).alias("weekly_trend"),
        "history_weeks",
        "last_week_orders",
    )


def cancellation_features(order_rows: DataFrame, restaurant_dim: DataFrame) -> DataFrame:
    """One row per order row with the features of the cancellation model and its label.

    Courier load is the courier's order rows in that week, from an aggregate
    joined back on (courier, week).
    """
    load = order_rows.groupBy("delivery_emp_id", "week_number").agg(F.count(F.lit(1)).alias("courier_load"))
    rows = order_rows.join(load, ["delivery_emp_id", "week_number"], "left")
    restaurants = restaurant_dim.select("restaurant_id", "city_name", "restaurant_rating")
    rows = rows.join(canonical_spelling(restaurants, "city_name"), "restaurant_id", "left")
    return rows.select(
        "order_id",
        "delivery_id",
        F.coalesce("city_name", F.lit("(unknown)")).alias("city"),
        F.coalesce(F.col("order_cost").cast("double"), F.lit(0.0)).alias("cost"),
        F.coalesce(F.col("discount").cast("double"), F.lit(0.0)).alias("discount_amount"),
        F.coalesce(F.col("courier_load").cast("double"), F.lit(0.0)).alias("courier_load"),
        F.coalesce(F.col("restaurant_rating").cast("double"), F.lit(0.0)).alias("rating"),
        F.col("restaurant_id").cast("string").alias("restaurant"),
        is_cancelled("delivery_status").cast("double").alias("label"),
    )


def cancellation_risk_model(order_rows: DataFrame, restaurant_dim: DataFrame, seed: int = 7) -> DataFrame:
    """Fit a logistic regression of cancellation and score every order row.

    Orders are split 80/20 by the hash of their id and the seed, so all deliveries of an
    order are either trained on or held out; every row is scored.  Cities and restaurants are hashed
    into a fixed number of features, so neither their labels nor the model grow with the data.  Output: order_id, delivery_id, split, label
    (1.0 for a cancelled delivery) and the predicted cancellation probability.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = cancellation_features(order_rows, restaurant_dim)
    held_out = F.pmod(F.xxhash64(F.lit(seed), "order_id"), F.lit(5)) == 0
    data = data.withColumn("split", F.when(held_out, "test").otherwise("train"))
    stages = [
        FeatureHasher(inputCols=["city", "restaurant"], outputCol="_places", numFeatures=HASHED_PLACES),
        VectorAssembler(
            inputCols=["_places", "cost", "discount_amount", "courier_load", "rating"],
            outputCol="_raw",
        ),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=False),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(data.where("split = 'train'"))
    return model.transform(data).select(
        "order_id",
        "delivery_id",
        "split",
        "label",
        vector_to_array("probability")[1].alias("cancel_probability"),
    )
