-- One row of headline figures.
WITH order_rows AS (SELECT o.order_id, o.customer_id, o.restaurant_id, o.delivery_emp_id, o.order_cost, o.discount, o.week_number, d.delivery_id, d.delivery_status, d.star_rating FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id), w AS (SELECT week_number, sum(CASE WHEN delivery_status = 4 THEN 0 WHEN delivery_status IN (1, 2, 3) THEN CAST(order_cost AS BIGINT) - discount END) AS revenue FROM order_rows GROUP BY 1)
SELECT (SELECT CAST(sum(CASE WHEN delivery_status = 4 THEN 0 WHEN delivery_status IN (1, 2, 3) THEN CAST(order_cost AS BIGINT) - discount END) AS BIGINT) FROM order_rows) AS total_revenue,
 (SELECT CAST(count(DISTINCT o.customer_id) AS BIGINT) FROM order_fact o JOIN restaurant_dim r ON o.restaurant_id = r.restaurant_id) AS total_customers,
 (SELECT CAST(sign(100 * count_if(delivery_status = 4)) * sign(count(*)) * ((2 * abs(CAST(100 * count_if(delivery_status = 4) AS HUGEINT)) * 100 + abs(count(*))) // NULLIF(2 * abs(CAST(count(*) AS HUGEINT)), 0)) AS DOUBLE) / 100 FROM order_rows) AS cancellation_rate_percent,
 (SELECT CAST(sign(sum(star_rating)) * sign(count(star_rating)) * ((2 * abs(CAST(sum(star_rating) AS HUGEINT)) * 100 + abs(count(star_rating))) // NULLIF(2 * abs(CAST(count(star_rating) AS HUGEINT)), 0)) AS DOUBLE) / 100 FROM order_rows) AS avg_delivery_rating,
 (SELECT week_number FROM w ORDER BY revenue DESC NULLS LAST, week_number NULLS FIRST LIMIT 1) AS top_week
