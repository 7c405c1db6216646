-- Rows, cancellations and revenue per week and cost band.
WITH order_rows AS (SELECT o.order_id, o.customer_id, o.restaurant_id, o.delivery_emp_id, o.order_cost, o.discount, o.week_number, d.delivery_id, d.delivery_status, d.star_rating FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id) SELECT week_number, CASE WHEN order_cost <= 70 THEN 'Low' WHEN order_cost <= 120 THEN 'Medium' WHEN order_cost > 120 THEN 'High' END AS cost_band,
 CAST(count(*) AS BIGINT) AS rows, CAST(count_if(delivery_status = 4) AS BIGINT) AS cancellations, CAST(sum(CASE WHEN delivery_status = 4 THEN 0 WHEN delivery_status IN (1, 2, 3) THEN CAST(order_cost AS BIGINT) - discount END) AS BIGINT) AS revenue FROM order_rows GROUP BY 1, 2
