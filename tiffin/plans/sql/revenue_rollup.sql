-- Revenue by city within country, country subtotals and a grand total, from master.
WITH staged AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, order_id, restaurant_id, delivery_id, customer_id ORDER BY file_row) AS rn FROM order_feed) WHERE rn = 1),
master AS (SELECT DISTINCT week_number, customer_id, customer_name, country_cd, email_address, order_id, order_cost, order_items, discount, delivery_emp_id, delivery_id, star_rating, delivery_status, restaurant_id, restaurant_name, city_name, address, locality, longitude, latitude, cuisines, restaurant_rating FROM staged), m AS (SELECT *, lower(strip_accents(country_cd)) AS kc, lower(strip_accents(city_name)) AS kt, CASE WHEN delivery_status = 4 THEN 0 WHEN delivery_status IN (1, 2, 3) THEN CAST(order_cost AS BIGINT) - discount END AS rev FROM master)
SELECT 'city' AS level, min(country_cd) AS country_cd, min(city_name) AS city_name, CAST(sum(rev) AS BIGINT) AS revenue FROM m GROUP BY kc, kt
UNION ALL SELECT 'country', min(country_cd), NULL, CAST(sum(rev) AS BIGINT) FROM m GROUP BY kc
UNION ALL SELECT 'all', NULL, NULL, CAST(sum(rev) AS BIGINT) FROM m
