-- Delivery facts after loading week 6 from master.
WITH staged AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, order_id, restaurant_id, delivery_id, customer_id ORDER BY file_row) AS rn FROM order_feed) WHERE rn = 1),
master AS (SELECT DISTINCT week_number, customer_id, customer_name, country_cd, email_address, order_id, order_cost, order_items, discount, delivery_emp_id, delivery_id, star_rating, delivery_status, restaurant_id, restaurant_name, city_name, address, locality, longitude, latitude, cuisines, restaurant_rating FROM staged), c AS (SELECT DISTINCT delivery_id, delivery_emp_id, order_id, delivery_status, restaurant_id, star_rating, week_number FROM master WHERE week_number = 6),
n AS (SELECT * FROM c EXCEPT SELECT delivery_id, delivery_emp_id, order_id, delivery_status, restaurant_id, star_rating, week_number FROM delivery_fact),
ok AS (SELECT delivery_id FROM n GROUP BY delivery_id HAVING count(*) = 1 AND delivery_id NOT IN (SELECT delivery_id FROM delivery_fact))
SELECT * FROM delivery_fact UNION ALL SELECT n.* FROM n JOIN ok USING (delivery_id)
