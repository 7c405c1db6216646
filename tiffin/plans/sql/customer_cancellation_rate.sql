-- Orders, cancellations and whole-percent rate per customer.
WITH order_rows AS (SELECT o.order_id, o.customer_id, o.restaurant_id, o.delivery_emp_id, o.order_cost, o.discount, o.week_number, d.delivery_id, d.delivery_status, d.star_rating FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id) SELECT customer_id, CAST(count(*) AS BIGINT) AS total_orders, CAST(count_if(delivery_status = 4) AS BIGINT) AS cancellations,
 100 * (CAST(sign(count_if(delivery_status = 4)) * sign(count(*)) * ((2 * abs(CAST(count_if(delivery_status = 4) AS HUGEINT)) * 100 + abs(count(*))) // NULLIF(2 * abs(CAST(count(*) AS HUGEINT)), 0)) AS DOUBLE) / 100) AS cancellation_rate_percent FROM order_rows GROUP BY customer_id
