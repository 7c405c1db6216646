-- Orders and revenue per restaurant and week from master, with the previous week's revenue.
WITH staged AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, order_id, restaurant_id, delivery_id, customer_id ORDER BY file_row) AS rn FROM order_feed) WHERE rn = 1),
master AS (SELECT DISTINCT week_number, customer_id, customer_name, country_cd, email_address, order_id, order_cost, order_items, discount, delivery_emp_id, delivery_id, star_rating, delivery_status, restaurant_id, restaurant_name, city_name, address, locality, longitude, latitude, cuisines, restaurant_rating FROM staged), w AS (SELECT restaurant_id, week_number, count(DISTINCT order_id) AS orders, CAST(sum(CASE WHEN delivery_status = 4 THEN 0 WHEN delivery_status IN (1, 2, 3) THEN CAST(order_cost AS BIGINT) - discount END) AS BIGINT) AS revenue FROM master GROUP BY 1, 2)
SELECT restaurant_id, week_number, CAST(orders AS BIGINT) AS orders, revenue,
 CASE WHEN week_number IS NOT NULL THEN lag(revenue) OVER (PARTITION BY restaurant_id, week_number IS NULL ORDER BY week_number) END AS previous_revenue FROM w
