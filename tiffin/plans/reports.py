"""Reports over the warehouse: volume, revenue, cancellations, ratings, couriers, places.

Inputs are the views of :mod:`tiffin.plans.views` or stored tables; outputs are
lazy DataFrames.  Conventions shared by all reports:

* Net revenue follows :func:`tiffin.functions.rules.net_revenue`; sums skip
  nulls and are null when nothing is left.
* Averages and rates are exact quotients rounded half away from zero
  (:mod:`tiffin.functions.exact`), to 4 places unless stated.
* Names of places are grouped ignoring case and accents
  (:mod:`tiffin.functions.names`).
* Every aggregate runs as a partial (map-side) aggregate before its shuffle,
  so a hot restaurant or courier costs one row per task, not a skewed
  partition.  Reports that join a dimension aggregate the facts by the join
  key first and join the aggregate, not the raw rows.
* Windows without a partition run only after aggregation, over one row per
  week or band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.exact import at_least, at_most, mean, percent, quotient_units, ratio
from tiffin.functions.names import merge_spellings, name_key
from tiffin.functions.rules import (
    cost_band,
    discount_band,
    is_cancelled,
    net_revenue,
    restaurant_band,
    star_band,
    status_label,
)

def _row_revenue():
    """Net revenue of an order row."""
    return net_revenue("order_cost", "discount", "delivery_status")


def _cancels():
    """Aggregate: rows with a cancelled status."""
    return F.count_if(is_cancelled("delivery_status"))


def _revenue():
    return F.sum(_row_revenue()).alias("revenue")


# ---------------------------------------------------------------- weekly trend


def weekly_order_count(customer_orders: DataFrame) -> DataFrame:
    """Orders per week, cancelled ones included."""
    return customer_orders.groupBy("week_number").agg(F.count("order_id").alias("no_of_orders"))


def weekly_avg_rating(order_rows: DataFrame) -> DataFrame:
    """Mean delivery stars per week."""
    return order_rows.groupBy("week_number").agg(mean("star_rating").alias("avg_delivery_rating"))


def weekly_avg_cost(customer_orders: DataFrame) -> DataFrame:
    """Mean order cost before discount per week."""
    return customer_orders.groupBy("week_number").agg(mean("order_cost").alias("avg_order_cost"))


def weekly_avg_items(customer_orders: DataFrame) -> DataFrame:
    """Mean items per order per week."""
    return customer_orders.groupBy("week_number").agg(mean("order_items").alias("avg_quantity"))


def weekly_revenue(order_rows: DataFrame) -> DataFrame:
    """Net revenue per week; an order with two deliveries counts twice."""
    return order_rows.groupBy("week_number").agg(_revenue())


def weekly_revenue_share(order_rows: DataFrame) -> DataFrame:
    """Each week's revenue as a percentage of all revenue.

    The total is a window sum over the weekly rows, so the input is read once.
    """
    weekly = weekly_revenue(order_rows)
    total = F.sum("revenue").over(Window.partitionBy())
    return weekly.select(
        "week_number",
        "revenue",
        ratio(F.col("revenue").cast("decimal(38,0)") * 100, total, 4).alias("pct_weekly_revenue"),
    )


def weekly_revenue_growth(order_rows: DataFrame) -> DataFrame:
    """Change in revenue from the previous week present, in percent.

    The previous week is the next lower week number in the data, not
    necessarily ``week - 1``; a null week sorts lowest.
    """
    weekly = weekly_revenue(order_rows)
    prev = F.lag("revenue").over(Window.orderBy(F.col("week_number").asc_nulls_first()))
    return (
        weekly.withColumn("previous_revenue", prev)
        .withColumn(
            "week_over_week_revenue_pct",
            ratio(
                (F.col("revenue") - F.col("previous_revenue")).cast("decimal(38,0)") * 100,
                F.col("previous_revenue"),
                4,
            ),
        )
        .select("week_number", "revenue", "previous_revenue", "week_over_week_revenue_pct")
    )


def top_revenue_week(order_rows: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` weeks with the most revenue; null revenue last, ties to the lower week."""
    return (
        weekly_revenue(order_rows)
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("week_number").asc_nulls_first())
        .limit(k)
    )


def weekly_kpi_summary(customer_orders: DataFrame, order_rows: DataFrame) -> DataFrame:
    """One dashboard row per week: volume, revenue, growth, cost, items, rating, cancellations."""
    volume = customer_orders.groupBy("week_number").agg(
        F.count("order_id").alias("no_of_orders"),
        mean("order_cost").alias("avg_order_cost"),
        mean("order_items").alias("avg_quantity"),
    )
    rows = order_rows.groupBy("week_number").agg(
        _revenue(),
        mean("star_rating").alias("avg_delivery_rating"),
        percent(_cancels(), F.count(F.lit(1)), 2).alias("cancellation_rate_percent"),
        F.lit(1).alias("_has_rows"),
    )
    prev = F.lag("revenue").over(Window.orderBy(F.col("week_number").asc_nulls_first()))
    rows = rows.withColumn(
        "week_over_week_revenue_pct",
        ratio((F.col("revenue") - prev).cast("decimal(38,0)") * 100, prev, 4),
    )
    joined = volume.join(rows, volume["week_number"].eqNullSafe(rows["week_number"]), "full_outer")
    return joined.select(
        F.coalesce(volume["week_number"], rows["week_number"]).alias("week_number"),
        F.coalesce(F.col("no_of_orders"), F.lit(0).cast("bigint")).alias("no_of_orders"),
        F.col("revenue"),
        F.col("week_over_week_revenue_pct"),
        F.col("avg_order_cost"),
        F.col("avg_quantity"),
        F.col("avg_delivery_rating"),
        F.col("cancellation_rate_percent"),
    )


# ---------------------------------------------------------------- customers


def customer_cancellation_rate(order_rows: DataFrame) -> DataFrame:
    """Orders, cancellations and the rate per customer, in whole percent.

    The rate is rounded to 2 places and then multiplied by 100, so 1 of 3 is 33.0.
    """
    return (
        order_rows.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_orders"), _cancels().alias("cancellations"))
        .withColumn(
            "cancellation_rate_percent",
            quotient_units("cancellations", "total_orders", 2).cast("double"),
        )
        .orderBy(F.col("cancellation_rate_percent").desc(), F.col("customer_id").asc_nulls_first())
    )


def _customer_stars(order_rows: DataFrame) -> DataFrame:
    return order_rows.groupBy("customer_id").agg(
        F.sum("star_rating").alias("_stars"), F.count("star_rating").alias("_rated")
    )


def customer_avg_rating(order_rows: DataFrame) -> DataFrame:
    """Mean stars each customer gave; highest first."""
    return (
        _customer_stars(order_rows)
        .select("customer_id", ratio("_stars", "_rated", 4).alias("avg_rating"))
        .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("customer_id").asc_nulls_first())
    )


def dissatisfied_customers(order_rows: DataFrame, max_rating: float = 3) -> DataFrame:
    """Customers whose mean rating is at most ``max_rating``, compared before rounding."""
    return (
        _customer_stars(order_rows)
        .where(at_most("_stars", "_rated", max_rating))
        .select("customer_id", ratio("_stars", "_rated", 4).alias("avg_rating"))
    )


def customer_lifetime_summary(order_rows: DataFrame) -> DataFrame:
    """Per customer: orders, deliveries, revenue, cancellations, first and last week, mean rating."""
    return order_rows.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("deliveries"),
        _revenue(),
        _cancels().alias("cancellations"),
        F.min("week_number").alias("first_week"),
        F.max("week_number").alias("last_week"),
        mean("star_rating").alias("avg_rating"),
    )


def customer_retention_cohorts(customer_orders: DataFrame) -> DataFrame:
    """Weekly retention of customers grouped by the week of their first order.

    Customer-weeks are made distinct once; the cohort week is a window minimum
    over the same customer partitioning, so no second shuffle of customers.
    """
    active = customer_orders.where(F.col("week_number").isNotNull()).select("customer_id", "week_number").distinct()
    with_cohort = active.withColumn("cohort_week", F.min("week_number").over(Window.partitionBy("customer_id")))
    cells = with_cohort.groupBy("cohort_week", "week_number").agg(F.count(F.lit(1)).alias("customers"))
    sizes = with_cohort.where(F.col("week_number") == F.col("cohort_week")).groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    return cells.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_number",
        "customers",
        "cohort_size",
        ratio("customers", "cohort_size", 4).alias("retention"),
    )


# ---------------------------------------------------------------- discounts and bands


def discount_rating_mix(order_rows: DataFrame, band: str = "HIGH") -> DataFrame:
    """Star-band shares among rows in one discount band.

    Unrated rows form a null band with ``cnt`` 0 but stay in the denominator.
    """
    cells = (
        order_rows.select(
            discount_band("discount").alias("discount_bucket"), star_band("star_rating").alias("rating_bucket")
        )
        .where(F.col("discount_bucket") == band)
        .groupBy("discount_bucket", "rating_bucket")
        .agg(F.count("rating_bucket").alias("cnt"), F.count(F.lit(1)).alias("_rows"))
    )
    total = F.sum("_rows").over(Window.partitionBy())
    return cells.select("discount_bucket", "rating_bucket", "cnt", ratio("cnt", total, 4).alias("ratio"))


def discount_rating_matrix(order_rows: DataFrame) -> DataFrame:
    """Star-band mix within every discount band, null bands included."""
    cells = (
        order_rows.select(
            discount_band("discount").alias("discount_bucket"), star_band("star_rating").alias("rating_bucket")
        )
        .groupBy("discount_bucket", "rating_bucket")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    band_total = F.sum("rows").over(Window.partitionBy("discount_bucket"))
    return cells.select("discount_bucket", "rating_bucket", "rows", ratio("rows", band_total, 4).alias("share"))


def cost_band_weekly_mix(order_rows: DataFrame) -> DataFrame:
    """Order rows, cancellations and revenue per week and cost band."""
    return (
        order_rows.withColumn("cost_band", cost_band("order_cost"))
        .groupBy("week_number", "cost_band")
        .agg(F.count(F.lit(1)).alias("rows"), _cancels().alias("cancellations"), _revenue())
    )


def status_weekly_mix(delivery_fact: DataFrame) -> DataFrame:
    """Deliveries per week and status label, with each label's share of the week."""
    cells = (
        delivery_fact.withColumn("status_label", status_label("delivery_status"))
        .groupBy("week_number", "status_label")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    week_total = F.sum("deliveries").over(Window.partitionBy("week_number"))
    return cells.select("week_number", "status_label", "deliveries", ratio("deliveries", week_total, 4).alias("share"))


# ---------------------------------------------------------------- couriers


def courier_weekly_deliveries(order_rows: DataFrame) -> DataFrame:
    """Deliveries per courier and week; a null courier is a group of its own."""
    return (
        order_rows.groupBy("week_number", "delivery_emp_id")
        .agg(F.count("delivery_id").alias("no_of_deliveries"))
        .orderBy(
            F.col("delivery_emp_id").asc_nulls_first(),
            F.col("week_number").asc_nulls_first(),
            F.col("no_of_deliveries").desc(),
        )
    )


def courier_weekly_rating(order_rows: DataFrame) -> DataFrame:
    """Mean stars per courier and week."""
    return (
        order_rows.groupBy("week_number", "delivery_emp_id")
        .agg(mean("star_rating").alias("avg_delivery_rating"))
        .orderBy(
            F.col("week_number").asc_nulls_first(),
            F.col("avg_delivery_rating").desc_nulls_last(),
            F.col("delivery_emp_id").asc_nulls_first(),
        )
    )


def _courier_weeks(order_rows: DataFrame) -> DataFrame:
    return (
        order_rows.where(F.col("delivery_emp_id").isNotNull())
        .groupBy("delivery_emp_id", "week_number")
        .agg(F.count("delivery_id").alias("deliveries"), F.count(F.lit(1)).alias("rows"))
    )


def overworked_couriers(order_rows: DataFrame, threshold: int = 150, distinct: bool = False) -> DataFrame:
    """Number of courier-weeks above ``threshold`` deliveries (or of distinct couriers)."""
    busy = _courier_weeks(order_rows).where(F.col("deliveries") > threshold)
    counted = F.count_distinct("delivery_emp_id") if distinct else F.count("delivery_emp_id")
    return busy.agg(counted.alias("count_of_overworked_employees"))


def courier_workload_share(order_rows: DataFrame, threshold: int = 150) -> DataFrame:
    """Each courier's deliveries, share of all courier deliveries, overloaded weeks and rank.

    The total is a scalar subquery over the per-courier aggregate, whose shuffle
    Spark reuses.  The rank is computed over distinct delivery counts (rank =
    1 + couriers with more deliveries), so no window holds every courier.
    """
    weeks = _courier_weeks(order_rows)
    per_courier = weeks.groupBy("delivery_emp_id").agg(
        F.sum("rows").alias("deliveries"),
        F.count_if(F.col("rows") > threshold).alias("overloaded_weeks"),
    )
    total = per_courier.agg(F.sum("deliveries")).scalar()
    levels = per_courier.groupBy("deliveries").agg(F.count(F.lit(1)).alias("_n"))
    ahead = F.sum("_n").over(
        Window.orderBy(F.col("deliveries").desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    levels = levels.select("deliveries", (F.coalesce(ahead, F.lit(0)) + 1).cast("int").alias("rank_by_deliveries"))
    return per_courier.join(levels, "deliveries").select(
        "delivery_emp_id",
        "deliveries",
        ratio("deliveries", total, 4).alias("share"),
        "overloaded_weeks",
        "rank_by_deliveries",
    )


# ---------------------------------------------------------------- places and restaurants


def _per_restaurant_deliveries(delivery_fact: DataFrame) -> DataFrame:
    return delivery_fact.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("all_orders"),
        _cancels().alias("cancellations"),
        F.count("delivery_emp_id").alias("with_courier"),
    )


def rating_band_cancellations(restaurant_dim: DataFrame, delivery_fact: DataFrame) -> DataFrame:
    """Cancelled fraction of deliveries per restaurant rating band, null band included."""
    per_restaurant = _per_restaurant_deliveries(delivery_fact)
    rated = restaurant_dim.select("restaurant_id", restaurant_band("restaurant_rating").alias("rating_bucket"))
    return (
        per_restaurant.join(rated, "restaurant_id")
        .groupBy("rating_bucket")
        .agg(F.sum("all_orders").alias("all_orders"), F.sum("cancellations").alias("cancellations"))
        .withColumn("rate_of_cancellation", ratio("cancellations", "all_orders", 4))
    )


def restaurant_cancellation_rate(restaurant_dim: DataFrame, delivery_fact: DataFrame) -> DataFrame:
    """Deliveries, cancellations and the cancelled fraction per known restaurant."""
    per_restaurant = _per_restaurant_deliveries(delivery_fact)
    return per_restaurant.join(restaurant_dim.select("restaurant_id", "restaurant_name", "city_name"), "restaurant_id").select(
        "restaurant_id",
        "restaurant_name",
        "city_name",
        "all_orders",
        "cancellations",
        ratio("cancellations", "all_orders", 4).alias("rate_of_cancellation"),
    )


def high_cancellation_cities(
    restaurant_dim: DataFrame, delivery_fact: DataFrame, min_rate: float = 0.1
) -> DataFrame:
    """Cities whose cancelled fraction of deliveries is at least ``min_rate``, compared exactly."""
    per_restaurant = _per_restaurant_deliveries(delivery_fact)
    per_spelling = (
        per_restaurant.join(restaurant_dim.select("restaurant_id", "city_name"), "restaurant_id")
        .groupBy("city_name")
        .agg(F.sum("all_orders").alias("all_orders"), F.sum("cancellations").alias("cancelled_orders"))
    )
    cities = merge_spellings(per_spelling, ["city_name"], sums=["all_orders", "cancelled_orders"])
    return cities.where(at_least("cancelled_orders", "all_orders", min_rate)).select(
        "city_name",
        "all_orders",
        "cancelled_orders",
        ratio("cancelled_orders", "all_orders", 4).alias("rate_of_cancellations"),
    )


def locality_courier_count(restaurant_dim: DataFrame, delivery_fact: DataFrame, distinct: bool = False) -> DataFrame:
    """Deliveries with a courier per restaurant locality (or distinct couriers)."""
    localities = restaurant_dim.select("restaurant_id", "locality")
    if distinct:
        pairs = delivery_fact.where(F.col("delivery_emp_id").isNotNull()).select("restaurant_id", "delivery_emp_id").distinct()
        joined = pairs.join(localities, "restaurant_id")
        out = joined.groupBy(name_key("locality").alias("_k")).agg(
            F.min("locality").alias("locality"), F.count_distinct("delivery_emp_id").alias("no_of_employees")
        )
    else:
        per_spelling = (
            _per_restaurant_deliveries(delivery_fact)
            .join(localities, "restaurant_id")
            .groupBy("locality")
            .agg(F.sum("with_courier").alias("no_of_employees"))
        )
        out = merge_spellings(per_spelling, ["locality"], sums=["no_of_employees"])
    return out.select("locality", "no_of_employees").orderBy(
        F.col("no_of_employees").desc(), F.col("locality").asc_nulls_first()
    )


def country_customer_count(restaurant_dim: DataFrame, order_fact: DataFrame, distinct: bool = False) -> DataFrame:
    """Order rows with a customer per restaurant country (or distinct customers)."""
    countries = restaurant_dim.select("restaurant_id", "country_cd")
    if distinct:
        pairs = order_fact.where(F.col("customer_id").isNotNull()).select("restaurant_id", "customer_id").distinct()
        out = (
            pairs.join(countries, "restaurant_id")
            .groupBy(name_key("country_cd").alias("_k"))
            .agg(F.min("country_cd").alias("country_cd"), F.count_distinct("customer_id").alias("no_of_customers"))
        )
    else:
        per_restaurant = order_fact.groupBy("restaurant_id").agg(F.count("customer_id").alias("no_of_customers"))
        per_spelling = (
            per_restaurant.join(countries, "restaurant_id")
            .groupBy("country_cd")
            .agg(F.sum("no_of_customers").alias("no_of_customers"))
        )
        out = merge_spellings(per_spelling, ["country_cd"], sums=["no_of_customers"])
    return out.select("country_cd", "no_of_customers").orderBy(
        F.col("no_of_customers").desc(), F.col("country_cd").asc_nulls_first()
    )


def city_restaurant_count(restaurant_dim: DataFrame) -> DataFrame:
    """Restaurants per city."""
    per_spelling = restaurant_dim.groupBy("city_name").agg(F.count("restaurant_id").alias("no_of_restaurants"))
    return merge_spellings(per_spelling, ["city_name"], sums=["no_of_restaurants"]).orderBy(
        F.col("no_of_restaurants").desc(), F.col("city_name").asc_nulls_first()
    )


def city_weekly_revenue(restaurant_dim: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Deliveries, cancellations and revenue per city and week."""
    per_restaurant = order_rows.groupBy("restaurant_id", "week_number").agg(
        F.count(F.lit(1)).alias("deliveries"), _cancels().alias("cancelled"), _revenue()
    )
    per_spelling = (
        per_restaurant.join(restaurant_dim.select("restaurant_id", "city_name"), "restaurant_id")
        .groupBy("city_name", "week_number")
        .agg(F.sum("deliveries").alias("deliveries"), F.sum("cancelled").alias("cancelled"), F.sum("revenue").alias("revenue"))
    )
    return merge_spellings(per_spelling, ["city_name"], keys=["week_number"], sums=["deliveries", "cancelled", "revenue"]).select(
        "city_name", "week_number", "deliveries", "cancelled", "revenue"
    )


def active_customers(restaurant_dim: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Exact number of distinct customers with an order at a known restaurant."""
    known = order_fact.join(restaurant_dim.select("restaurant_id"), "restaurant_id", "left_semi")
    return known.agg(F.count_distinct("customer_id").alias("total_customers"))


# ---------------------------------------------------------------- revenue from master


def restaurant_revenue(master: DataFrame) -> DataFrame:
    """Revenue per restaurant and name; a renamed restaurant shows once per name."""
    per_spelling = master.groupBy("restaurant_id", "restaurant_name").agg(_revenue())
    merged = merge_spellings(per_spelling, ["restaurant_name"], keys=["restaurant_id"], sums=["revenue"])
    return merged.orderBy(
        F.col("revenue").desc_nulls_last(),
        F.col("restaurant_id").asc_nulls_first(),
        F.col("restaurant_name").asc_nulls_first(),
    )


def country_revenue(master: DataFrame) -> DataFrame:
    """Revenue per country, highest first."""
    per_spelling = master.groupBy("country_cd").agg(_revenue())
    return merge_spellings(per_spelling, ["country_cd"], sums=["revenue"]).orderBy(
        F.col("revenue").desc_nulls_last(), F.col("country_cd").asc_nulls_first()
    )


def city_revenue(master: DataFrame) -> DataFrame:
    """Revenue per city, highest first; spellings of one city merge."""
    per_spelling = master.groupBy("city_name").agg(_revenue())
    return merge_spellings(per_spelling, ["city_name"], sums=["revenue"]).orderBy(
        F.col("revenue").desc_nulls_last(), F.col("city_name").asc_nulls_first()
    )


def revenue_rollup(master: DataFrame) -> DataFrame:
    """Revenue by city within country, with country subtotals and a grand total."""
    per_spelling = master.groupBy("country_cd", "city_name").agg(_revenue())
    rolled = per_spelling.rollup(
        name_key("country_cd").alias("_country"), name_key("city_name").alias("_city")
    ).agg(
        F.min("country_cd").alias("country_cd"),
        F.min("city_name").alias("city_name"),
        F.sum("revenue").alias("revenue"),
        F.grouping_id().alias("_level"),
    )
    level = F.when(F.col("_level") == 0, "city").when(F.col("_level") == 1, "country").otherwise("all")
    return rolled.select(
        level.alias("level"),
        F.when(F.col("_level") <= 1, F.col("country_cd")).alias("country_cd"),
        F.when(F.col("_level") == 0, F.col("city_name")).alias("city_name"),
        "revenue",
    )


def restaurant_weekly_revenue(master: DataFrame) -> DataFrame:
    """Orders and revenue per restaurant and week, with the restaurant's previous week's revenue."""
    weekly = master.groupBy("restaurant_id", "week_number").agg(
        F.count_distinct("order_id").alias("orders"), _revenue()
    )
    w = Window.partitionBy("restaurant_id", F.col("week_number").isNull()).orderBy("week_number")
    prev = F.when(F.col("week_number").isNotNull(), F.lag("revenue").over(w))
    return weekly.select("restaurant_id", "week_number", "orders", "revenue", prev.alias("previous_revenue"))


# ---------------------------------------------------------------- headline figures


def total_revenue(order_rows: DataFrame) -> DataFrame:
    """All net revenue over the order rows; null when there are none."""
    return order_rows.agg(F.sum(_row_revenue()).alias("total_revenue"))


def overall_cancellation_rate(order_rows: DataFrame) -> DataFrame:
    """Percent of order rows cancelled, to 2 places; null when there are none."""
    return order_rows.agg(percent(_cancels(), F.count(F.lit(1)), 2).alias("cancellation_rate_percent"))


def overall_avg_rating(order_rows: DataFrame) -> DataFrame:
    """Mean delivery stars over all order rows, to 2 places."""
    return order_rows.agg(mean("star_rating", 2).alias("avg_delivery_rating"))


def executive_summary(order_rows: DataFrame, restaurant_dim: DataFrame, order_fact: DataFrame) -> DataFrame:
    """One board-level row: revenue, active customers, cancellation rate, rating, top week."""
    weekly = weekly_revenue(order_rows)
    top = weekly.orderBy(F.col("revenue").desc_nulls_last(), F.col("week_number").asc_nulls_first()).limit(1)
    figures = order_rows.agg(
        F.sum(_row_revenue()).alias("total_revenue"),
        percent(_cancels(), F.count(F.lit(1)), 2).alias("cancellation_rate_percent"),
        mean("star_rating", 2).alias("avg_delivery_rating"),
    )
    customers = active_customers(restaurant_dim, order_fact)
    return figures.select(
        "total_revenue",
        customers.scalar().alias("total_customers"),
        "cancellation_rate_percent",
        "avg_delivery_rating",
        top.select("week_number").scalar().alias("top_week"),
    )


# ---------------------------------------------------------------- follow-ups


def restaurant_name_history(master: DataFrame) -> DataFrame:
    """Every name each restaurant id carried in master, with its first and last week.

    The restaurant dimension keeps the first name it saw, so renames show only
    here: ``names_for_id`` above 1 marks a renamed restaurant.  Names are
    compared exactly.
    """
    per_name = master.groupBy("restaurant_id", "restaurant_name").agg(
        F.min("week_number").alias("first_week"),
        F.max("week_number").alias("last_week"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("restaurant_id"))
    return per_name.withColumn("names_for_id", names)


def courier_weekly_cancellations(order_rows: DataFrame) -> DataFrame:
    """Per courier and week: deliveries, cancelled, late and on-time rows, with rates.

    Tells overload (many deliveries) apart from courier quality (many late or
    cancelled ones).  Rows without a courier are left out.
    """
    status = F.col("delivery_status")
    cells = (
        order_rows.where(F.col("delivery_emp_id").isNotNull())
        .groupBy("delivery_emp_id", "week_number")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(status == 4).alias("cancelled"),
            F.count_if(status == 2).alias("late"),
            F.count_if(status == 1).alias("on_time"),
        )
    )
    return cells.select(
        "delivery_emp_id",
        "week_number",
        "deliveries",
        "cancelled",
        "late",
        "on_time",
        ratio("cancelled", "deliveries", 4).alias("cancel_rate"),
        ratio("late", "deliveries", 4).alias("late_rate"),
    )


def customer_weekly_churn(customer_orders: DataFrame) -> DataFrame:
    """Per week: customers who ordered, how many did not order in the next week present, and the share.

    The next week is the next higher week number in the data.  The last week
    has no next week, so its churn is null.  Customer-weeks are made distinct
    once; whether a customer came back is one join of that table with itself
    shifted by one week, on (customer, week), with no window over a customer's
    history.
    """
    active = customer_orders.where(F.col("week_number").isNotNull()).select("customer_id", "week_number").distinct()
    weeks = active.select("week_number").distinct()
    next_week = weeks.withColumn("next_week", F.lead("week_number").over(Window.orderBy("week_number")))
    with_next = active.join(next_week, "week_number")
    returned = active.select("customer_id", F.col("week_number").alias("next_week"), F.lit(True).alias("_back"))
    flagged = with_next.join(returned, ["customer_id", "next_week"], "left")
    per_week = flagged.groupBy("week_number", "next_week").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_back").isNull()).alias("_gone"),
    )
    churned = F.when(F.col("next_week").isNotNull(), F.col("_gone"))
    return per_week.select(
        "week_number",
        "customers",
        churned.alias("churned"),
        ratio(churned, F.col("customers"), 4).alias("churn_share"),
    )


def cuisine_revenue(restaurant_dim: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Order rows and revenue per single cuisine, highest revenue first.

    Restaurants list their cuisines separated by commas.  An order row counts in full for each of its
    restaurant's cuisines, once even if the list repeats one; restaurants without any form one group.  Order
    rows are added up per restaurant before the lists are split.
    """
    per_restaurant = order_rows.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("order_rows"), _revenue())
    parts = F.filter(F.transform(F.split("cuisines", ","), lambda part: F.trim(part)), lambda part: part != "")
    listed = restaurant_dim.select("restaurant_id", F.explode_outer(parts).alias("cuisine"))
    single = listed.groupBy("restaurant_id", name_key("cuisine").alias("_key")).agg(F.min("cuisine").alias("cuisine"))
    per_spelling = per_restaurant.join(single, "restaurant_id").groupBy("cuisine").agg(
        F.sum("order_rows").alias("order_rows"), F.sum("revenue").alias("revenue")
    )
    return merge_spellings(per_spelling, ["cuisine"], sums=["order_rows", "revenue"]).orderBy(
        F.col("revenue").desc_nulls_last(), F.col("cuisine").asc_nulls_first()
    )


def weekly_revenue_bridge(order_rows: DataFrame) -> DataFrame:
    """Each week's change in revenue, split by what customers did since the previous week present.

    ``new_revenue`` comes from customers without an earlier order, ``returning_revenue`` from those who
    skipped the previous week, ``increase`` and ``decrease`` from those who ordered in both, and ``lost_revenue`` is what
    those who stayed away had brought.  Previous revenue plus the five gives the week's revenue.  Rows without a
    known revenue count as 0, those without a week are left out, and those without a customer are one customer.

    Each customer-week adds to its own week and to the next one, so one window over a customer's few weeks suffices.
    """
    value = F.coalesce(_row_revenue(), F.lit(0))
    active = order_rows.where("week_number IS NOT NULL").groupBy("customer_id", "week_number").agg(F.sum(value).alias("own"))
    in_order = Window.orderBy("week_number")
    weeks = active.select("week_number").distinct().select(
        "week_number",
        F.lag("week_number").over(in_order).alias("previous_week"),
        F.lead("week_number").over(in_order).alias("next_week"),
    )
    by_week = Window.partitionBy("customer_id").orderBy("week_number")
    seen = active.select(
        "*",
        F.lag("week_number").over(by_week).alias("last_seen"),
        F.lag("own").over(by_week).alias("last_own"),
        F.lead("week_number").over(by_week).alias("seen_next"),
    ).join(weeks, "week_number")
    stayed = F.col("last_seen") == F.col("previous_week")
    change = F.col("own") - F.col("last_own")
    causes = {
        "previous_revenue": F.lit(0),
        "new_revenue": F.when(F.col("last_seen").isNull(), F.col("own")),
        "returning_revenue": F.when(F.col("last_seen") != F.col("previous_week"), F.col("own")),
        "increase": F.when(stayed & (change > 0), change),
        "decrease": F.when(stayed & (change < 0), change),
        "lost_revenue": F.lit(0),
        "revenue": F.col("own"),
    }
    left = F.when(F.col("seen_next").isNull() | (F.col("seen_next") != F.col("next_week")), -F.col("own"))
    leaving = dict.fromkeys(causes, F.lit(0)) | {"previous_revenue": F.col("own"), "lost_revenue": left}
    here, later = (
        F.struct(
            F.col(week).alias("week_number"),
            F.col(before).alias("previous_week"),
            *[F.coalesce(amount, F.lit(0)).cast("long").alias(name) for name, amount in amounts.items()],
        )
        for week, before, amounts in (("week_number", "previous_week", causes), ("next_week", "week_number", leaving))
    )
    return (
        seen.select(F.inline(F.array(here, later)))
        .where("week_number IS NOT NULL AND previous_week IS NOT NULL")
        .groupBy("week_number", "previous_week")
        .agg(*[F.sum(name).alias(name) for name in causes])
    )


def weekly_master_summary(kpis: DataFrame, master: DataFrame) -> DataFrame:
    """The weekly dashboard rows with the revenue of master's rows of each week, late ones included.

    Weeks that only master holds have no orders and no other figures.
    """
    of_master = master.groupBy("week_number").agg(_revenue()).select(
        F.col("week_number").alias("_week"), F.col("revenue").alias("master_revenue")
    )
    joined = kpis.join(of_master, F.col("week_number").eqNullSafe(F.col("_week")), "full_outer")
    figures = [c for c in kpis.columns if c not in ("week_number", "no_of_orders")]
    return joined.select(
        F.coalesce("week_number", "_week").alias("week_number"),
        F.coalesce("no_of_orders", F.lit(0)).alias("no_of_orders"),
        *figures,
        "master_revenue",
    )
