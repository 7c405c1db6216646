-- Each week's share of all revenue, in percent.
WITH order_rows AS (SELECT o.order_id, o.customer_id, o.restaurant_id, o.delivery_emp_id, o.order_cost, o.discount, o.week_number, d.delivery_id, d.delivery_status, d.star_rating FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id), w AS (SELECT week_number, CAST(sum(CASE WHEN delivery_status = 4 THEN 0 WHEN delivery_status IN (1, 2, 3) THEN CAST(order_cost AS BIGINT) - discount END) AS BIGINT) AS revenue FROM order_rows GROUP BY week_number),
t AS (SELECT sum(revenue) AS total FROM w)
SELECT week_number, revenue, CAST(sign(100 * revenue) * sign(total) * ((2 * abs(CAST(100 * revenue AS HUGEINT)) * 10000 + abs(total)) // NULLIF(2 * abs(CAST(total AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS pct_weekly_revenue FROM w, t
