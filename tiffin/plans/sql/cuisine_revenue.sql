-- Order rows and revenue per single cuisine of the restaurants' comma-separated lists.
WITH order_rows AS (SELECT o.restaurant_id, CASE WHEN d.delivery_status = 4 THEN 0 WHEN d.delivery_status IN (1, 2, 3) THEN CAST(o.order_cost AS BIGINT) - o.discount END AS revenue FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id),
parts AS (SELECT restaurant_id, trim(unnest(string_split(cuisines, ',')), ' ') AS cuisine FROM restaurant_dim),
single AS (SELECT restaurant_id, min(cuisine) AS cuisine FROM parts WHERE cuisine <> '' GROUP BY restaurant_id, lower(strip_accents(cuisine))),
listed AS (SELECT r.restaurant_id, s.cuisine FROM restaurant_dim r LEFT JOIN single s ON r.restaurant_id = s.restaurant_id)
SELECT min(l.cuisine) AS cuisine, count(*) AS order_rows, CAST(sum(o.revenue) AS BIGINT) AS revenue
FROM order_rows o JOIN listed l ON o.restaurant_id = l.restaurant_id GROUP BY lower(strip_accents(l.cuisine))
