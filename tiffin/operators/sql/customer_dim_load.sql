-- Customer dimension after inserting customers first seen in master with one variant.
WITH staged AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, order_id, restaurant_id, delivery_id, customer_id ORDER BY file_row) AS rn FROM order_feed) WHERE rn = 1),
master AS (SELECT DISTINCT week_number, customer_id, customer_name, country_cd, email_address, order_id, order_cost, order_items, discount, delivery_emp_id, delivery_id, star_rating, delivery_status, restaurant_id, restaurant_name, city_name, address, locality, longitude, latitude, cuisines, restaurant_rating FROM staged), v AS (SELECT DISTINCT customer_id, customer_name, email_address, country_cd FROM master WHERE customer_id NOT IN (SELECT customer_id FROM customer_dim)),
one AS (SELECT customer_id FROM v GROUP BY customer_id HAVING count(*) = 1)
SELECT * FROM customer_dim UNION ALL SELECT v.* FROM v JOIN one USING (customer_id)
