-- Weekly retention by first-order week.
WITH customer_orders AS (SELECT c.customer_id, c.customer_name, c.country_cd, o.order_id, o.restaurant_id, o.order_cost, o.order_items, o.discount, o.week_number FROM order_fact o JOIN customer_dim c ON o.customer_id = c.customer_id), a AS (SELECT DISTINCT customer_id, week_number FROM customer_orders WHERE week_number IS NOT NULL),
c AS (SELECT customer_id, min(week_number) AS cohort_week FROM a GROUP BY customer_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week),
x AS (SELECT c.cohort_week, a.week_number, count(*) AS customers FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT x.cohort_week, x.week_number, CAST(x.customers AS BIGINT) AS customers, CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(sign(x.customers) * sign(s.cohort_size) * ((2 * abs(CAST(x.customers AS HUGEINT)) * 10000 + abs(s.cohort_size)) // NULLIF(2 * abs(CAST(s.cohort_size AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS retention FROM x JOIN s USING (cohort_week)
