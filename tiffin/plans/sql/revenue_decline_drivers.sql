-- Each week's change in net revenue by cause, over all order rows and per city.
WITH counted AS (SELECT o.restaurant_id, o.week_number AS week, d.delivery_status <> 4 AS delivered, o.order_cost AS cost, o.discount
  FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id
  WHERE o.week_number IS NOT NULL AND (d.delivery_status = 4 OR (d.delivery_status IN (1, 2, 3) AND o.order_cost IS NOT NULL AND o.discount IS NOT NULL))),
placed AS (SELECT 'all' AS level, NULL AS city, NULL AS spelling, * FROM counted
  UNION ALL SELECT 'city', lower(strip_accents(r.city_name)), r.city_name, c.* FROM counted c JOIN restaurant_dim r ON c.restaurant_id = r.restaurant_id),
names AS (SELECT level, city, min(spelling) AS city_name FROM placed GROUP BY ALL),
weekly AS (SELECT level, city, week, CAST(count(*) AS HUGEINT) AS n, CAST(count(*) FILTER (delivered) AS HUGEINT) AS s,
  coalesce(sum(cost) FILTER (delivered), 0) AS c, coalesce(sum(discount) FILTER (delivered), 0) AS d FROM placed GROUP BY ALL),
weeks AS (SELECT week, lag(week) OVER (ORDER BY week) AS previous FROM (SELECT DISTINCT week FROM counted)),
pairs AS (SELECT x.level, x.city_name, w.week, w.previous, coalesce(a.n, 0) AS n, coalesce(a.s, 0) AS s, coalesce(a.c, 0) AS c, coalesce(a.d, 0) AS d,
    coalesce(b.n, 0) AS n0, coalesce(b.s, 0) AS s0, coalesce(b.c, 0) AS c0, coalesce(b.d, 0) AS d0
  FROM names x CROSS JOIN weeks w
  LEFT JOIN weekly a ON a.level = x.level AND a.city IS NOT DISTINCT FROM x.city AND a.week = w.week
  LEFT JOIN weekly b ON b.level = x.level AND b.city IS NOT DISTINCT FROM x.city AND b.week = w.previous
  WHERE w.previous IS NOT NULL AND (a.n IS NOT NULL OR b.n IS NOT NULL)),
changes AS (SELECT *, (c0 - d0) * (n - n0) AS volume, (c0 - d0) * (s * n0 - n * s0) AS cancelled, c * s0 - s * c0 AS costs, s * d0 - d * s0 AS discounts FROM pairs)
SELECT level, city_name, week AS week_number, previous AS previous_week, CAST(c0 - d0 AS BIGINT) AS previous_revenue,
  CASE WHEN s0 = 0 THEN CAST(c - d AS DOUBLE) ELSE CAST(sign(volume) * ((200 * abs(volume) + n0) // nullif(2 * n0, 0)) AS DOUBLE) / 100 END AS volume_effect,
  CASE WHEN s0 = 0 THEN 0.0::DOUBLE ELSE CAST(sign(cancelled) * ((200 * abs(cancelled) + s0 * n0) // nullif(2 * s0 * n0, 0)) AS DOUBLE) / 100 END AS cancellation_effect,
  CASE WHEN s0 = 0 THEN 0.0::DOUBLE ELSE CAST(sign(costs) * ((200 * abs(costs) + s0) // nullif(2 * s0, 0)) AS DOUBLE) / 100 END AS cost_effect,
  CASE WHEN s0 = 0 THEN 0.0::DOUBLE ELSE CAST(sign(discounts) * ((200 * abs(discounts) + s0) // nullif(2 * s0, 0)) AS DOUBLE) / 100 END AS discount_effect,
  CAST(c - d AS BIGINT) AS revenue
FROM changes
