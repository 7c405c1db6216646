-- Keys with more than one variant across master and the stored tables.
WITH staged AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, order_id, restaurant_id, delivery_id, customer_id ORDER BY file_row) AS rn FROM order_feed) WHERE rn = 1),
master AS (SELECT DISTINCT week_number, customer_id, customer_name, country_cd, email_address, order_id, order_cost, order_items, discount, delivery_emp_id, delivery_id, star_rating, delivery_status, restaurant_id, restaurant_name, city_name, address, locality, longitude, latitude, cuisines, restaurant_rating FROM staged),
o AS (SELECT DISTINCT order_id, delivery_emp_id, customer_id, restaurant_id, order_cost, order_items, discount, week_number FROM (SELECT order_id, delivery_emp_id, customer_id, restaurant_id, order_cost, order_items, discount, week_number FROM master UNION ALL SELECT order_id, delivery_emp_id, customer_id, restaurant_id, order_cost, order_items, discount, week_number FROM order_fact)),
d AS (SELECT DISTINCT delivery_id, delivery_emp_id, order_id, delivery_status, restaurant_id, star_rating, week_number FROM (SELECT delivery_id, delivery_emp_id, order_id, delivery_status, restaurant_id, star_rating, week_number FROM master UNION ALL SELECT delivery_id, delivery_emp_id, order_id, delivery_status, restaurant_id, star_rating, week_number FROM delivery_fact)),
c AS (SELECT DISTINCT customer_id, customer_name, email_address, country_cd FROM master WHERE customer_id NOT IN (SELECT customer_id FROM customer_dim)),
r AS (SELECT DISTINCT restaurant_id, restaurant_name, city_name, country_cd, address, locality, latitude, longitude, cuisines, restaurant_rating FROM master WHERE restaurant_id NOT IN (SELECT restaurant_id FROM restaurant_dim))
SELECT 'order' AS "check", order_id AS key_value, CAST(count(*) AS BIGINT) AS variants FROM o GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'delivery', delivery_id, count(*) FROM d GROUP BY delivery_id HAVING count(*) > 1
UNION ALL SELECT 'customer', customer_id, count(*) FROM c GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'restaurant', restaurant_id, count(*) FROM r GROUP BY restaurant_id HAVING count(*) > 1
