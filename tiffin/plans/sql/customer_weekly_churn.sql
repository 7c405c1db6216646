-- Customers per week and those who did not order in the next week present.
WITH a AS (SELECT DISTINCT o.customer_id, o.week_number FROM order_fact o JOIN customer_dim c ON o.customer_id = c.customer_id WHERE o.week_number IS NOT NULL),
w AS (SELECT week_number, lead(week_number) OVER (ORDER BY week_number) AS next_week FROM (SELECT DISTINCT week_number FROM a)),
f AS (SELECT a.week_number, w.next_week, EXISTS (SELECT 1 FROM a b WHERE b.customer_id = a.customer_id AND b.week_number = w.next_week) AS back FROM a JOIN w USING (week_number)),
g AS (SELECT week_number, next_week, count(*) AS customers, count_if(NOT back) AS gone FROM f GROUP BY 1, 2)
SELECT week_number, CAST(customers AS BIGINT) AS customers, CAST(CASE WHEN next_week IS NOT NULL THEN gone END AS BIGINT) AS churned,
 CASE WHEN next_week IS NOT NULL THEN CAST(sign(gone) * sign(customers) * ((2 * abs(CAST(gone AS HUGEINT)) * 10000 + abs(customers)) // NULLIF(2 * abs(CAST(customers AS HUGEINT)), 0)) AS DOUBLE) / 10000 END AS churn_share FROM g
