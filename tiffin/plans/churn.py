"""The chance that a customer doesn't order next week, learned from who stayed away in earlier weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.session import checkpoint_root

# What the model knows of a customer before a week, as whole numbers.
HISTORY = ["orders", "last_orders", "active_weeks", "weeks_away", "weeks_known"]


def customer_weeks(*orders: DataFrame) -> DataFrame:
    """Weeks in which each customer ordered, with the orders first seen then: (customer_id, week_number, new_orders).

    Each input holds customer_id, week_number and order_id; rows without customer or week are left out.
    """
    rows = None
    for part in orders:
        part = part.select("customer_id", "order_id", "week_number").where("customer_id IS NOT NULL AND week_number IS NOT NULL")
        rows = part if rows is None else rows.unionByName(part)
    # An order may come in several weeks if a late row repeats it.
    by_order = rows.groupBy("customer_id", "order_id").agg(F.array_sort(F.collect_set("week_number")).alias("weeks"))
    return (
        by_order.select("customer_id", F.posexplode("weeks").alias("place", "week_number"))
        .groupBy("customer_id", "week_number")
        .agg(F.count_if(F.col("place") == 0).alias("new_orders"))
    )


def histories(active: DataFrame) -> DataFrame:
    """What was known of each customer before every week after their first, and whether they ordered then.

    The weeks are those in which anybody ordered and the one after the last, for which ``ordered`` is null.  A customer's history
    only changes in weeks with an order, so each such week describes all weeks up to the next one.
    """
    weeks = active.select("week_number").distinct()
    last = weeks.agg(F.max("week_number").alias("last_week"))
    so_far = Window.partitionBy("customer_id").orderBy("week_number")
    known = active.join(F.broadcast(last)).select(
        "customer_id",
        "last_week",
        F.col("week_number").alias("seen"),
        F.lead("week_number").over(so_far).alias("seen_next"),
        F.min("week_number").over(so_far).alias("first_seen"),
        F.sum("new_orders").over(so_far).alias("orders"),
        F.col("new_orders").alias("last_orders"),
        F.count("*").over(so_far).alias("active_weeks"),
    )
    until = F.coalesce("seen_next", F.col("last_week") + 1)
    described = known.withColumn("week_number", F.explode(F.sequence(F.col("seen") + 1, until)))
    judged = weeks.union(last.select(F.col("last_week") + 1))
    return described.join(F.broadcast(judged), "week_number").select(
        "customer_id",
        "week_number",
        "last_week",
        "orders",
        "last_orders",
        "active_weeks",
        (F.col("week_number") - F.col("seen")).alias("weeks_away"),
        (F.col("week_number") - F.col("first_seen")).alias("weeks_known"),
        F.when(F.col("week_number") <= F.col("last_week"), F.col("week_number").eqNullSafe(F.col("seen_next"))).alias("ordered"),
    )


def _with_risk(examples: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``churn_risk`` to customers, learned from examples with a known ``ordered``; 0.5 if there are none."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import SQLTransformer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Equal histories are one weighted example, so the model's input stays small however many customers there are.
    # Customers' habits drift, so an example of the week before counts half.
    recency = F.pow(F.lit(0.5), F.col("last_week") - F.col("week_number"))
    counted = examples.groupBy(*HISTORY, F.when(F.col("ordered"), 0.0).otherwise(1.0).alias("label")).agg(
        F.sum(recency).alias("customers")
    )
    if counted.isEmpty():
        return customers.withColumn("churn_risk", F.lit(0.5))
    measures = {
        "volume": "ln(1 + orders)",
        "pace": "ln(1 + orders / weeks_known)",
        "latest_pace": "ln(1 + last_orders / weeks_away)",
        "regularity": "active_weeks / weeks_known",
        "absence": "ln(weeks_away)",
    }
    derived = ", ".join(f"{rule} AS {name}" for name, rule in measures.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {derived} FROM __THIS__"),
        VectorAssembler(inputCols=list(measures), outputCol="features"),
        LogisticRegression(weightCol="customers", regParam=1e-4, maxIter=50),
    ]
    scored = Pipeline(stages=stages).fit(counted).transform(customers)
    return scored.select(*customers.columns, vector_to_array("probability")[1].alias("churn_risk"))


def customer_churn_risk(order_fact: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Each customer's chance of not ordering in the last week present and in the one after it.

    The last week's chances are learned from earlier weeks only, so ``ordered`` tells how good they are; the next week's
    are learned from all weeks.  Customers appear from the week after their first order.
    """
    # Read by both models and both forecasts, so worked out once.
    checkpoint_root(order_fact.sparkSession)
    known = histories(customer_weeks(order_fact, order_feed).checkpoint())
    last, following = F.col("last_week"), F.col("last_week") + 1
    parts = [
        _with_risk(known.where(F.col("week_number") < week), known.where(F.col("week_number") == week))
        for week in (last, following)
    ]
    return parts[0].unionByName(parts[1]).select("customer_id", "week_number", "churn_risk", "ordered")
