"""Business rules of the order and delivery data, as Catalyst expressions.

Each rule maps Columns to a Column, so it inlines into whole-stage generated
code and works inside aggregates.  None of the banding rules has a fallback:
null or out-of-range input gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.functions.columns import as_column

# Delivery status codes.
ON_TIME, LATE, EARLY, CANCELLED = 1, 2, 3, 4
DELIVERED = (ON_TIME, LATE, EARLY)

# Status code -> label, as the reports print them.
STATUS_LABELS = {
    1: "On-time Delivery",
    2: "Late Delivery",
    3: "Early Delivery",
    4: "Order Cancelled",
}


def net_revenue(cost, discount, status) -> Column:
    """Revenue an order row earns: nothing when cancelled, else cost minus discount.

    A cancelled row (status 4) earns 0 even when its cost is unknown.  Delivered
    rows (status 1, 2 or 3) earn ``cost - discount``, which is negative when the
    discount exceeds the cost and null when either is null.  Any other or null
    status is null, so sums skip it.
    """
    cost, discount, status = as_column(cost), as_column(discount), as_column(status)
    return (
        F.when(status == CANCELLED, F.lit(0).cast("bigint"))
        .when(status.isin(*DELIVERED), cost.cast("bigint") - discount.cast("bigint"))
        .alias("net_revenue")
    )


def cancelled_flag(status) -> Column:
    """1 for a cancelled delivery, 0 otherwise, including a null status."""
    return F.when(as_column(status) == CANCELLED, 1).otherwise(0).cast("int")


def is_cancelled(status) -> Column:
    """True for a cancelled delivery; a null status is not cancelled."""
    return F.coalesce(as_column(status) == CANCELLED, F.lit(False))


def status_label(status) -> Column:
    """The status code in words; unknown or null codes give null."""
    status = as_column(status)
    expr = None
    for code, label in STATUS_LABELS.items():
        expr = (F.when if expr is None else expr.when)(status == code, label)
    return expr


def cost_band(cost) -> Column:
    """'Low' up to 70, 'Medium' above 70 up to 120, 'High' above 120."""
    cost = as_column(cost)
    return F.when(cost <= 70, "Low").when(cost <= 120, "Medium").when(cost > 120, "High")


def discount_band(discount) -> Column:
    """'LOW' 15-18, 'Medium' 19-21, 'HIGH' 22 and up; below 15 is null.

    The discount is an amount of money, not a percentage.  The mixed case of
    'Medium' is how the reports have always printed it.
    """
    d = as_column(discount)
    return (
        F.when(d.between(15, 18), "LOW")
        .when(d.between(19, 21), "Medium")
        .when(d >= 22, "HIGH")
    )


def star_band(stars) -> Column:
    """'LOW' for 1-2 stars, 'MEDIUM' for 3-4, 'HIGH' for 5."""
    s = as_column(stars)
    return F.when(s.isin(1, 2), "LOW").when(s.isin(3, 4), "MEDIUM").when(s == 5, "HIGH")


def restaurant_band(rating) -> Column:
    """'low' up to 3, 'medium' above 3 and below 4, 'high' from 4 to 5."""
    r = as_column(rating)
    return F.when(r <= 3, "low").when(r < 4, "medium").when(r <= 5, "high")


# SQL bodies of the same rules, for registration as SQL functions.
SQL_FUNCTIONS = {
    "net_revenue": (
        "cost INT, discount INT, status INT",
        "BIGINT",
        "CASE WHEN status = 4 THEN CAST(0 AS BIGINT) "
        "WHEN status IN (1, 2, 3) THEN CAST(cost AS BIGINT) - CAST(discount AS BIGINT) END",
    ),
    "status_label": (
        "status INT",
        "STRING",
        "CASE status WHEN 1 THEN 'On-time Delivery' WHEN 2 THEN 'Late Delivery' "
        "WHEN 3 THEN 'Early Delivery' WHEN 4 THEN 'Order Cancelled' END",
    ),
    "cost_band": (
        "cost INT",
        "STRING",
        "CASE WHEN cost <= 70 THEN 'Low' WHEN cost <= 120 THEN 'Medium' "
        "WHEN cost > 120 THEN 'High' END",
    ),
}


def register_sql_functions(spark) -> None:
    """Expose the revenue, status and cost rules to SQL as temporary functions.

    SQL functions are inlined by the analyser, so they add no Python stage.
    """
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
            f"RETURNS {returns} RETURN {body}"
        )
