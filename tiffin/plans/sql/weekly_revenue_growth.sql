-- Week-over-week revenue change against the previous week present.
WITH order_rows AS (SELECT o.order_id, o.customer_id, o.restaurant_id, o.delivery_emp_id, o.order_cost, o.discount, o.week_number, d.delivery_id, d.delivery_status, d.star_rating FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id), w AS (SELECT week_number, CAST(sum(CASE WHEN delivery_status = 4 THEN 0 WHEN delivery_status IN (1, 2, 3) THEN CAST(order_cost AS BIGINT) - discount END) AS BIGINT) AS revenue FROM order_rows GROUP BY week_number),
p AS (SELECT week_number, revenue, lag(revenue) OVER (ORDER BY week_number NULLS FIRST) AS previous_revenue FROM w)
SELECT week_number, revenue, previous_revenue, CAST(sign(100 * (revenue - previous_revenue)) * sign(previous_revenue) * ((2 * abs(CAST(100 * (revenue - previous_revenue) AS HUGEINT)) * 10000 + abs(previous_revenue)) // NULLIF(2 * abs(CAST(previous_revenue AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS week_over_week_revenue_pct FROM p
