-- Each name a restaurant id carried in master, with first and last week.
WITH staged AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, order_id, restaurant_id, delivery_id, customer_id ORDER BY file_row) AS rn FROM order_feed) WHERE rn = 1),
master AS (SELECT DISTINCT week_number, customer_id, customer_name, country_cd, email_address, order_id, order_cost, order_items, discount, delivery_emp_id, delivery_id, star_rating, delivery_status, restaurant_id, restaurant_name, city_name, address, locality, longitude, latitude, cuisines, restaurant_rating FROM staged), n AS (SELECT restaurant_id, restaurant_name, min(week_number) AS first_week, max(week_number) AS last_week,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT order_id) AS BIGINT) AS orders FROM master GROUP BY 1, 2)
SELECT *, CAST(count(*) OVER (PARTITION BY restaurant_id) AS BIGINT) AS names_for_id FROM n
