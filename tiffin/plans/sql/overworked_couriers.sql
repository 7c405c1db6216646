-- Courier-weeks above 150 deliveries.
WITH order_rows AS (SELECT o.order_id, o.customer_id, o.restaurant_id, o.delivery_emp_id, o.order_cost, o.discount, o.week_number, d.delivery_id, d.delivery_status, d.star_rating FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id), c AS (SELECT delivery_emp_id, week_number, count(delivery_id) AS n FROM order_rows WHERE delivery_emp_id IS NOT NULL GROUP BY 1, 2)
SELECT CAST(count(*) AS BIGINT) AS count_of_overworked_employees FROM c WHERE n > 150
