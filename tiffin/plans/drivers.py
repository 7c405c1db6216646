"""Why weekly revenue changed: order volume, cancellations, order cost and discounts, overall and per city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.exact import ratio
from tiffin.functions.names import name_key
from tiffin.functions.rules import is_cancelled

# Per week: order rows, those delivered, and the cost and discount of the delivered ones.
FIGURES = ["placed", "delivered", "cost", "discount"]


def weekly_figures(order_rows: DataFrame, restaurant_dim: DataFrame) -> DataFrame:
    """The figures of every week, over all rows (level 'all') and per city of a known restaurant (level 'city').

    Rows without a week or with an unknown revenue are left out.  Cities group ignoring case and accents.
    """
    delivered = F.col("delivery_status").isin(1, 2, 3) & F.col("order_cost").isNotNull() & F.col("discount").isNotNull()
    by_restaurant = (
        order_rows.where(F.col("week_number").isNotNull() & (is_cancelled("delivery_status") | delivered))
        .groupBy("restaurant_id", "week_number")
        .agg(
            F.count("*").alias("placed"),
            F.count_if(delivered).alias("delivered"),
            F.coalesce(F.sum(F.when(delivered, F.col("order_cost"))), F.lit(0)).alias("cost"),
            F.coalesce(F.sum(F.when(delivered, F.col("discount"))), F.lit(0)).alias("discount"),
        )
    )
    sums = [F.sum(c).alias(c) for c in FIGURES]
    cities = restaurant_dim.select("restaurant_id", "city_name", F.lit(True).alias("known"))
    by_spelling = by_restaurant.join(cities, "restaurant_id", "left").groupBy("known", "city_name", "week_number").agg(*sums)
    everything = F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("city_name"))
    city = F.when(F.col("known"), F.struct(F.lit("city").alias("level"), "city_name"))
    levels = by_spelling.select("week_number", *FIGURES, F.inline(F.array_compact(F.array(everything, city))))
    shown = F.min("city_name").over(Window.partitionBy("level", name_key("city_name")))
    return levels.withColumn("city_name", shown).groupBy("level", "city_name", "week_number").agg(*sums)


def _revenue_effects() -> dict[str, Column]:
    """The change from the figures ending in 0 to the others, in four steps from rows placed to discounts.

    Each step is one exact quotient.  Without deliveries before there is nothing to compare with, so all is volume.
    """
    n, s, c, d, n0, s0, c0, d0 = (F.col(x + end).cast("decimal(38,0)") for end in ("", "0") for x in FIGURES)
    r0 = c0 - d0
    steps = {
        "volume_effect": (r0 * (n - n0), n0),
        "cancellation_effect": (r0 * (s * n0 - n * s0), s0 * n0),
        "cost_effect": (c * s0 - s * c0, s0),
        "discount_effect": (s * d0 - d * s0, s0),
    }
    alone = {"volume_effect": (c - d).cast("double")}
    return {
        name: F.when(s0 == 0, alone.get(name, F.lit(0.0))).otherwise(ratio(change, base, 2))
        for name, (change, base) in steps.items()
    }


def revenue_decline_drivers(order_rows: DataFrame, restaurant_dim: DataFrame) -> DataFrame:
    """Each week's change in net revenue against the previous week present, split into four causes.

    ``volume_effect`` is what more or fewer order rows brought at the previous week's revenue per row,
    ``cancellation_effect`` what a changed share of cancellations did, ``cost_effect`` and ``discount_effect`` what changed
    costs and discounts of delivered rows did.  Previous revenue and the four add up to the revenue, but for rounding to 2 places.
    A city has a row for each week in which, or in the week before which, it has order rows.
    """
    weekly = weekly_figures(order_rows, restaurant_dim)
    in_order = Window.orderBy("week_number")
    weeks = weekly.where("level = 'all'").select(
        "week_number",
        F.lag("week_number").over(in_order).alias("previous_week"),
        F.lead("week_number").over(in_order).alias("next_week"),
    )
    # Each week's figures count for the week itself and, as those to compare with, for the next one.
    here, later = (
        F.struct(
            F.col(week).alias("week_number"),
            F.col(previous).alias("previous_week"),
            *[(F.col(c) if end == own else F.lit(0).cast("long")).alias(c + end) for end in ("", "0") for c in FIGURES],
        )
        for week, previous, own in (("week_number", "previous_week", ""), ("next_week", "week_number", "0"))
    )
    return (
        weekly.join(weeks, "week_number")
        .select("level", "city_name", F.inline(F.array(here, later)))
        .where("week_number IS NOT NULL AND previous_week IS NOT NULL")
        .groupBy("level", "city_name", "week_number", "previous_week")
        .agg(*[F.sum(c + end).alias(c + end) for end in ("", "0") for c in FIGURES])
        .select(
            "level",
            "city_name",
            "week_number",
            "previous_week",
            (F.col("cost0") - F.col("discount0")).alias("previous_revenue"),
            *[effect.alias(name) for name, effect in _revenue_effects().items()],
            (F.col("cost") - F.col("discount")).alias("revenue"),
        )
    )
