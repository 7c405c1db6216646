"""Reports written in SQL over the registered views agree with the DataFrame jobs."""

from tests.compare import assert_same_rows
from tiffin import jobs
from tiffin.plans.views import register_sql


def test_sql_over_registered_views(spark, sf001):
    names = register_sql(spark, sf001)
    assert {"master", "order_deliveries", "city_orders"} <= set(names)
    weekly = spark.sql(
        "SELECT week_number, sum(net_revenue(order_cost, discount, delivery_status)) AS revenue "
        "FROM order_deliveries GROUP BY week_number"
    ).collect()
    assert_same_rows([tuple(r) for r in weekly], [tuple(r) for r in jobs.weekly_revenue(spark, sf001).collect()])
    labels = spark.sql("SELECT status_label(delivery_status) AS l, count(*) FROM order_deliveries GROUP BY 1").collect()
    assert {r[0] for r in labels} <= {"On-time Delivery", "Late Delivery", "Early Delivery", "Order Cancelled", None}
    assert spark.sql("SELECT count(*) FROM city_orders").collect()[0][0] == jobs.city_orders(spark, sf001).count()
