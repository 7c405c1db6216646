"""Row rules on boundary values, as DataFrame expressions and as SQL functions."""

from decimal import Decimal

from tiffin.functions import rules
from tiffin.functions.exact import mean, percent, quotient_units, ratio


def test_rules_on_boundaries(spark):
    rows = [
        # cost, discount, status, stars, rating
        (70, 14, 1, 5, Decimal("3.0")),
        (71, 15, 2, 4, Decimal("3.9")),
        (120, 18, 4, 1, Decimal("4.0")),
        (121, 19, 3, 3, Decimal("5.0")),
        (100, 21, 4, 2, Decimal("5.1")),
        (90, 22, 9, None, None),
        (20, 22, 2, 0, Decimal("3.1")),
        (None, 23, 4, 6, Decimal("-1.0")),
        (None, 24, 1, None, Decimal("0.0")),
        (80, None, None, 5, Decimal("4.5")),
    ]
    df = spark.createDataFrame(rows, "cost int, discount int, status int, stars int, rating decimal(2,1)")
    out = df.select(
        rules.net_revenue("cost", "discount", "status").alias("rev"),
        rules.cost_band("cost").alias("cb"),
        rules.discount_band("discount").alias("db"),
        rules.star_band("stars").alias("sb"),
        rules.restaurant_band("rating").alias("rb"),
        rules.status_label("status").alias("sl"),
        rules.cancelled_flag("status").alias("cf"),
    ).collect()
    assert [r.rev for r in out] == [56, 56, 0, 102, 0, None, -2, 0, None, None]
    assert [r.cb for r in out] == ["Low", "Medium", "Medium", "High", "Medium", "Medium", "Low", None, None, "Medium"]
    assert [r.db for r in out] == [None, "LOW", "LOW", "Medium", "Medium", "HIGH", "HIGH", "HIGH", "HIGH", None]
    assert [r.sb for r in out] == ["HIGH", "MEDIUM", "LOW", "MEDIUM", "LOW", None, None, None, None, "HIGH"]
    assert [r.rb for r in out] == ["low", "medium", "high", "high", None, None, "medium", "low", "low", "high"]
    assert [r.sl for r in out] == [
        "On-time Delivery", "Late Delivery", "Order Cancelled", "Early Delivery",
        "Order Cancelled", None, "Late Delivery", "Order Cancelled", "On-time Delivery", None,
    ]
    assert [r.cf for r in out] == [0, 0, 1, 0, 1, 0, 0, 1, 0, 0]


def test_sql_functions_match_columns(spark):
    rules.register_sql_functions(spark)
    got = spark.sql(
        "SELECT net_revenue(100, 30, 2), net_revenue(NULL, 30, 4), net_revenue(100, 30, 9), "
        "status_label(3), cost_band(120), cost_band(121)"
    ).collect()[0]
    assert tuple(got) == (70, 0, None, "Early Delivery", "Medium", "High")


def test_exact_quotients(spark):
    df = spark.createDataFrame([(23, 160), (57, 200), (1, 3), (-1, 8), (5, 0), (None, 4)], "a long, b long")
    out = df.select(
        percent("a", "b", 2).alias("pct"),
        quotient_units("a", "b", 2).alias("units"),
        ratio("a", "b", 4).alias("r4"),
    ).collect()
    assert [r.pct for r in out] == [14.38, 28.5, 33.33, -12.5, None, None]
    assert [r.units for r in out] == [14, 29, 33, -13, None, None]
    assert [r.r4 for r in out] == [0.1438, 0.285, 0.3333, -0.125, None, None]
    m = spark.createDataFrame([(1,), (2,), (2,), (None,)], "x int").agg(mean("x", 4)).collect()[0][0]
    assert m == 1.6667
