-- Cost band of each order.
SELECT order_id, order_cost, CASE WHEN order_cost <= 70 THEN 'Low' WHEN order_cost <= 120 THEN 'Medium' WHEN order_cost > 120 THEN 'High' END AS cost_band FROM order_fact
