"""A plan that moves deliveries from overloaded couriers to others who already work in the same place and week.

The plan is made on counts per courier and place, not on deliveries.  In each round overloaded couriers offer what they have too
much, places deal the offers to couriers with room, and these accept up to their room.  An offer is only turned down by a
courier who is full then, so every round settles something and the last one finds nothing left to move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.functions.names import with_name_group
from tiffin.session import checkpoint_root

PLACE = ["week_number", "city", "locality"]
COURIER = ["week_number", "delivery_emp_id"]
# A courier's rows of a place are numbered in so many parts, so that a very busy courier isn't numbered by one task.
PARTS = 32


def placed_rows(order_rows: DataFrame, restaurant_dim: DataFrame) -> DataFrame:
    """Order rows with the place of their restaurant; spellings of a place that differ in case or accents are one."""
    places = with_name_group(restaurant_dim.select("restaurant_id", "city_name", F.col("locality").alias("area")), "city_name", "city")
    places = with_name_group(places, "area", "locality").select("restaurant_id", "city", "locality")
    return order_rows.join(places, "restaurant_id", "left").select("delivery_id", "order_id", "delivery_emp_id", *PLACE)


def _before(amount: str, group: list[str], *order: Column | str) -> Column:
    """Sum of ``amount`` over the rows of the group that come earlier."""
    earlier = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(earlier), F.lit(0))


def _share(amount: str, total: Column | str, before: Column) -> Column:
    """What a row gets of ``total`` if each row takes up to ``amount`` in turn."""
    total = F.col(total) if isinstance(total, str) else total
    return F.greatest(F.lit(0), F.least(F.col(amount), total - before))


def _one_round(state: DataFrame, number: int) -> DataFrame:
    """Moves (place, courier, gives, moved) that are possible now; in each place as many are given as taken."""
    able = state.where("room > 0 AND rows > 0")
    givers, takers = able.where("gives"), able.where("NOT gives")
    turn = F.xxhash64(F.lit(number), "delivery_emp_id", *PLACE)
    offers = (
        givers.join(takers.select(*PLACE).distinct(), PLACE, "left_semi")
        .withColumn("offer", _share("rows", "room", _before("rows", COURIER, turn, *PLACE)))
        .where("offer > 0")
    )
    dealt = (
        takers.join(offers.groupBy(*PLACE).agg(F.sum("offer").alias("offered")), PLACE)
        .withColumn("dealt", _share("room", "offered", _before("room", PLACE, turn, "delivery_emp_id")))
        .where("dealt > 0")
    )
    taken = dealt.withColumn("moved", _share("dealt", "room", _before("dealt", COURIER, turn, *PLACE))).where("moved > 0")
    given = (
        offers.join(taken.groupBy(*PLACE).agg(F.sum("moved").alias("taken")), PLACE)
        .withColumn("moved", _share("offer", "taken", _before("offer", PLACE, turn, "delivery_emp_id")))
        .where("moved > 0")
    )
    columns = [*PLACE, "delivery_emp_id", "gives", "moved"]
    return given.select(*columns).union(taken.select(*columns))


def planned_moves(spark: SparkSession, rows: DataFrame, threshold: int) -> DataFrame:
    """How many rows each courier gives or takes in each place: (place, courier, gives, moved).

    ``rows`` are placed rows.  ``room`` is what a courier may still give or take in a week.
    """
    checkpoint_root(spark)
    counts = rows.where("delivery_emp_id IS NOT NULL AND week_number IS NOT NULL").groupBy(*PLACE, "delivery_emp_id")
    counts = counts.agg(F.count("*").alias("rows"))
    load = F.sum("rows").over(Window.partitionBy(*COURIER))
    sides = (
        counts.withColumn("load", load)
        .where((F.col("load") != threshold) & F.col("city").isNotNull() & F.col("locality").isNotNull())
        .select(*PLACE, "delivery_emp_id", "rows", (F.col("load") > threshold).alias("gives"), F.abs(F.col("load") - threshold).alias("room"))
    )
    both = sides.groupBy(*PLACE).agg(F.count_if("gives").alias("givers"), F.count("*").alias("n")).where("givers > 0 AND givers < n")
    state = sides.join(both.select(*PLACE), PLACE, "left_semi").checkpoint()
    rounds = []
    while True:
        moves = _one_round(state, len(rounds)).checkpoint()
        rounds.append(moves)
        if moves.isEmpty():
            break
        done = moves.groupBy(*COURIER).agg(F.sum("moved").alias("in_week"))
        here = moves.select(*PLACE, "delivery_emp_id", F.when(F.col("gives"), F.col("moved")).otherwise(0).alias("gone"))
        state = (
            state.join(done, COURIER, "left")
            .join(here, [*PLACE, "delivery_emp_id"], "left")
            .select(
                *PLACE,
                "delivery_emp_id",
                (F.col("rows") - F.coalesce("gone", F.lit(0))).alias("rows"),
                "gives",
                (F.col("room") - F.coalesce("in_week", F.lit(0))).alias("room"),
            )
            .checkpoint()
        )
    return reduce(DataFrame.union, rounds).groupBy(*PLACE, "delivery_emp_id", "gives").agg(F.sum("moved").alias("moved"))


def courier_rebalancing(
    spark: SparkSession, order_rows: DataFrame, restaurant_dim: DataFrame, threshold: int = 150
) -> DataFrame:
    """Every order row with its courier and the one planned for it, ``planned_emp_id``.

    Couriers with more than ``threshold`` order rows in a week give rows away, down to the threshold at the least.  Those who take
    them have an order row in the same week, city and locality already and end at the threshold at the most.  No further row
    could move.  Rows without courier, week, city or locality stay, but count as load.
    """
    rows = placed_rows(order_rows, restaurant_dim)
    moves = planned_moves(spark, rows, threshold).checkpoint()
    # Both sides of a place number their moves from 1: a row to give meets the slot of the same number.
    taken = moves.where("NOT gives").withColumn("first", _before("moved", PLACE, "delivery_emp_id"))
    slots = taken.select(
        *PLACE,
        F.col("delivery_emp_id").alias("taker"),
        F.explode(F.sequence(F.col("first") + 1, F.col("first") + F.col("moved"))).alias("slot"),
    )
    given = moves.where("gives").select(*PLACE, "delivery_emp_id", F.col("moved").alias("to_give"))
    own = [*PLACE, "delivery_emp_id", "part"]
    offered = rows.join(given.select(*PLACE, "delivery_emp_id"), [*PLACE, "delivery_emp_id"], "left_semi").withColumn(
        "part", F.pmod(F.xxhash64("delivery_id"), F.lit(PARTS))
    )
    parts = offered.groupBy(*own).agg(F.count("*").alias("rows")).join(given, [*PLACE, "delivery_emp_id"])
    parts = parts.withColumn("quota", _share("rows", "to_give", _before("rows", [*PLACE, "delivery_emp_id"], "part"))).where("quota > 0")
    parts = parts.select(*own, "quota", _before("quota", PLACE, "delivery_emp_id", "part").alias("first"))
    number = F.row_number().over(Window.partitionBy(*own).orderBy("delivery_id"))
    moved = (
        offered.withColumn("n", number)
        .join(parts, own)
        .where("n <= quota")
        .select("delivery_id", *PLACE, (F.col("first") + F.col("n")).alias("slot"))
        .join(slots, [*PLACE, "slot"])
        .select("delivery_id", "taker")
    )
    return order_rows.join(moved, "delivery_id", "left").select(
        "delivery_id",
        "order_id",
        "week_number",
        "delivery_emp_id",
        F.coalesce("taker", "delivery_emp_id").alias("planned_emp_id"),
    )
