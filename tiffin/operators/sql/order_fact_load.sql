-- Order facts after loading week 6 from master.
WITH staged AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, order_id, restaurant_id, delivery_id, customer_id ORDER BY file_row) AS rn FROM order_feed) WHERE rn = 1),
master AS (SELECT DISTINCT week_number, customer_id, customer_name, country_cd, email_address, order_id, order_cost, order_items, discount, delivery_emp_id, delivery_id, star_rating, delivery_status, restaurant_id, restaurant_name, city_name, address, locality, longitude, latitude, cuisines, restaurant_rating FROM staged), c AS (SELECT DISTINCT order_id, delivery_emp_id, customer_id, restaurant_id, order_cost, order_items, discount, week_number FROM master WHERE week_number = 6),
n AS (SELECT * FROM c EXCEPT SELECT order_id, delivery_emp_id, customer_id, restaurant_id, order_cost, order_items, discount, week_number FROM order_fact),
ok AS (SELECT order_id FROM n GROUP BY order_id HAVING count(*) = 1 AND order_id NOT IN (SELECT order_id FROM order_fact))
SELECT * FROM order_fact UNION ALL SELECT n.* FROM n JOIN ok USING (order_id)
