-- Each week's revenue against the previous week present, customer by customer.
WITH order_rows AS (SELECT coalesce(o.customer_id, -1) AS customer, o.week_number AS week, coalesce(CASE WHEN d.delivery_status IN (1, 2, 3) THEN CAST(o.order_cost AS BIGINT) - o.discount END, 0) AS revenue FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id WHERE o.week_number IS NOT NULL),
active AS (SELECT customer, week, sum(revenue) AS revenue FROM order_rows GROUP BY ALL),
weeks AS (SELECT week, lag(week) OVER (ORDER BY week) AS previous FROM (SELECT DISTINCT week FROM active)),
pairs AS (SELECT w.week, w.previous, c.customer, a.revenue AS own, b.revenue AS before, EXISTS (SELECT 1 FROM active e WHERE e.customer = c.customer AND e.week < w.week) AS known
  FROM weeks w CROSS JOIN (SELECT DISTINCT customer FROM active) c LEFT JOIN active a ON a.customer = c.customer AND a.week = w.week LEFT JOIN active b ON b.customer = c.customer AND b.week = w.previous WHERE w.previous IS NOT NULL)
SELECT week AS week_number, previous AS previous_week, CAST(coalesce(sum(before), 0) AS BIGINT) AS previous_revenue,
  CAST(coalesce(sum(own) FILTER (NOT known), 0) AS BIGINT) AS new_revenue,
  CAST(coalesce(sum(own) FILTER (known AND before IS NULL), 0) AS BIGINT) AS returning_revenue,
  CAST(coalesce(sum(own - before) FILTER (own > before), 0) AS BIGINT) AS increase,
  CAST(coalesce(sum(own - before) FILTER (own < before), 0) AS BIGINT) AS decrease,
  CAST(coalesce(sum(-before) FILTER (own IS NULL), 0) AS BIGINT) AS lost_revenue,
  CAST(coalesce(sum(own), 0) AS BIGINT) AS revenue
FROM pairs GROUP BY week, previous
