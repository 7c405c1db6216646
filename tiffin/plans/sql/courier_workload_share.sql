-- Each courier's deliveries, share, overloaded weeks and rank.
WITH order_rows AS (SELECT o.order_id, o.customer_id, o.restaurant_id, o.delivery_emp_id, o.order_cost, o.discount, o.week_number, d.delivery_id, d.delivery_status, d.star_rating FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id), cw AS (SELECT delivery_emp_id, week_number, count(*) AS n FROM order_rows WHERE delivery_emp_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT delivery_emp_id, sum(n) AS deliveries, count_if(n > 150) AS overloaded_weeks FROM cw GROUP BY 1),
t AS (SELECT sum(deliveries) AS total FROM c)
SELECT delivery_emp_id, CAST(deliveries AS BIGINT) AS deliveries, CAST(sign(deliveries) * sign(total) * ((2 * abs(CAST(deliveries AS HUGEINT)) * 10000 + abs(total)) // NULLIF(2 * abs(CAST(total AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS share, CAST(overloaded_weeks AS BIGINT) AS overloaded_weeks,
 CAST(rank() OVER (ORDER BY deliveries DESC) AS INTEGER) AS rank_by_deliveries FROM c, t
