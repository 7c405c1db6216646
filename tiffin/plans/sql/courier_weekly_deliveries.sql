-- Deliveries per courier and week.
WITH order_rows AS (SELECT o.order_id, o.customer_id, o.restaurant_id, o.delivery_emp_id, o.order_cost, o.discount, o.week_number, d.delivery_id, d.delivery_status, d.star_rating FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id) SELECT week_number, delivery_emp_id, CAST(count(delivery_id) AS BIGINT) AS no_of_deliveries FROM order_rows GROUP BY 1, 2
