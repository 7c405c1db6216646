-- Restaurant dimension after inserting restaurants first seen in master with one variant.
WITH staged AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, order_id, restaurant_id, delivery_id, customer_id ORDER BY file_row) AS rn FROM order_feed) WHERE rn = 1),
master AS (SELECT DISTINCT week_number, customer_id, customer_name, country_cd, email_address, order_id, order_cost, order_items, discount, delivery_emp_id, delivery_id, star_rating, delivery_status, restaurant_id, restaurant_name, city_name, address, locality, longitude, latitude, cuisines, restaurant_rating FROM staged), v AS (SELECT DISTINCT restaurant_id, restaurant_name, city_name, country_cd, address, locality, latitude, longitude, cuisines, restaurant_rating FROM master WHERE restaurant_id NOT IN (SELECT restaurant_id FROM restaurant_dim)),
one AS (SELECT restaurant_id FROM v GROUP BY restaurant_id HAVING count(*) = 1)
SELECT * FROM restaurant_dim UNION ALL SELECT v.* FROM v JOIN one USING (restaurant_id)
