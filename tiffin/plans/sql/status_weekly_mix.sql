-- Deliveries per week and status label with the label's share of the week.
WITH c AS (SELECT week_number, CASE delivery_status WHEN 1 THEN 'On-time Delivery' WHEN 2 THEN 'Late Delivery' WHEN 3 THEN 'Early Delivery' WHEN 4 THEN 'Order Cancelled' END AS status_label, count(*) AS deliveries FROM delivery_fact GROUP BY 1, 2)
SELECT week_number, status_label, CAST(deliveries AS BIGINT) AS deliveries, CAST(sign(deliveries) * sign(sum(deliveries) OVER (PARTITION BY week_number)) * ((2 * abs(CAST(deliveries AS HUGEINT)) * 10000 + abs(sum(deliveries) OVER (PARTITION BY week_number))) // NULLIF(2 * abs(CAST(sum(deliveries) OVER (PARTITION BY week_number) AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS share FROM c
