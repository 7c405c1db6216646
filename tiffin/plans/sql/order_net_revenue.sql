-- Net revenue of each order row.
WITH order_rows AS (SELECT o.order_id, o.customer_id, o.restaurant_id, o.delivery_emp_id, o.order_cost, o.discount, o.week_number, d.delivery_id, d.delivery_status, d.star_rating FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id) SELECT order_id, delivery_id, order_cost, discount, delivery_status, CASE WHEN delivery_status = 4 THEN 0 WHEN delivery_status IN (1, 2, 3) THEN CAST(order_cost AS BIGINT) - discount END AS net_revenue FROM order_rows
