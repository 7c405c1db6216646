-- Master after appending every staged file in load order: the first loaded row of each key.
WITH s AS (SELECT *, row_number() OVER (PARTITION BY source_file, order_id, restaurant_id, delivery_id, customer_id ORDER BY file_row) AS rn FROM order_feed),
o AS (SELECT *, row_number() OVER (PARTITION BY order_id, restaurant_id, delivery_id, customer_id
   ORDER BY CAST(regexp_extract(source_file, '-w(\d\d)', 1) AS INTEGER), replace(source_file, '-supplement', ''), contains(source_file, '-supplement'), source_file, file_row) AS k FROM s WHERE rn = 1)
SELECT week_number, customer_id, customer_name, country_cd, email_address, order_id, order_cost, order_items, discount, delivery_emp_id, delivery_id, star_rating, delivery_status, restaurant_id, restaurant_name, city_name, address, locality, longitude, latitude, cuisines, restaurant_rating FROM o WHERE k = 1
