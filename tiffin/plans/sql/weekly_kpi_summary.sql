-- One row per week of volume, revenue, growth, cost, items, rating and cancellations.
WITH customer_orders AS (SELECT c.customer_id, c.customer_name, c.country_cd, o.order_id, o.restaurant_id, o.order_cost, o.order_items, o.discount, o.week_number FROM order_fact o JOIN customer_dim c ON o.customer_id = c.customer_id), order_rows AS (SELECT o.order_id, o.customer_id, o.restaurant_id, o.delivery_emp_id, o.order_cost, o.discount, o.week_number, d.delivery_id, d.delivery_status, d.star_rating FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id),
v AS (SELECT week_number, count(order_id) AS no_of_orders, CAST(sign(sum(order_cost)) * sign(count(order_cost)) * ((2 * abs(CAST(sum(order_cost) AS HUGEINT)) * 10000 + abs(count(order_cost))) // NULLIF(2 * abs(CAST(count(order_cost) AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS avg_order_cost, CAST(sign(sum(order_items)) * sign(count(order_items)) * ((2 * abs(CAST(sum(order_items) AS HUGEINT)) * 10000 + abs(count(order_items))) // NULLIF(2 * abs(CAST(count(order_items) AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS avg_quantity FROM customer_orders GROUP BY week_number),
r AS (SELECT week_number, CAST(sum(CASE WHEN delivery_status = 4 THEN 0 WHEN delivery_status IN (1, 2, 3) THEN CAST(order_cost AS BIGINT) - discount END) AS BIGINT) AS revenue, CAST(sign(sum(star_rating)) * sign(count(star_rating)) * ((2 * abs(CAST(sum(star_rating) AS HUGEINT)) * 10000 + abs(count(star_rating))) // NULLIF(2 * abs(CAST(count(star_rating) AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS avg_delivery_rating,
        CAST(sign(100 * count_if(delivery_status = 4)) * sign(count(*)) * ((2 * abs(CAST(100 * count_if(delivery_status = 4) AS HUGEINT)) * 100 + abs(count(*))) // NULLIF(2 * abs(CAST(count(*) AS HUGEINT)), 0)) AS DOUBLE) / 100 AS cancellation_rate_percent FROM order_rows GROUP BY week_number),
g AS (SELECT *, lag(revenue) OVER (ORDER BY week_number NULLS FIRST) AS prev FROM r)
SELECT coalesce(v.week_number, g.week_number) AS week_number, CAST(coalesce(v.no_of_orders, 0) AS BIGINT) AS no_of_orders, g.revenue,
  CAST(sign(100 * (g.revenue - g.prev)) * sign(g.prev) * ((2 * abs(CAST(100 * (g.revenue - g.prev) AS HUGEINT)) * 10000 + abs(g.prev)) // NULLIF(2 * abs(CAST(g.prev AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS week_over_week_revenue_pct, v.avg_order_cost, v.avg_quantity, g.avg_delivery_rating, g.cancellation_rate_percent
FROM v FULL OUTER JOIN g ON v.week_number IS NOT DISTINCT FROM g.week_number
