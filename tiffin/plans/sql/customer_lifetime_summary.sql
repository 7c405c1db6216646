-- Per customer lifetime totals.
WITH order_rows AS (SELECT o.order_id, o.customer_id, o.restaurant_id, o.delivery_emp_id, o.order_cost, o.discount, o.week_number, d.delivery_id, d.delivery_status, d.star_rating FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id) SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(CASE WHEN delivery_status = 4 THEN 0 WHEN delivery_status IN (1, 2, 3) THEN CAST(order_cost AS BIGINT) - discount END) AS BIGINT) AS revenue,
 CAST(count_if(delivery_status = 4) AS BIGINT) AS cancellations, min(week_number) AS first_week, max(week_number) AS last_week,
 CAST(sign(sum(star_rating)) * sign(count(star_rating)) * ((2 * abs(CAST(sum(star_rating) AS HUGEINT)) * 10000 + abs(count(star_rating))) // NULLIF(2 * abs(CAST(count(star_rating) AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS avg_rating FROM order_rows GROUP BY customer_id
