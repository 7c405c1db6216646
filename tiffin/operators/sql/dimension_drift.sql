-- Known customers and restaurants whose master attributes differ from the stored dimension.
WITH staged AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, order_id, restaurant_id, delivery_id, customer_id ORDER BY file_row) AS rn FROM order_feed) WHERE rn = 1),
master AS (SELECT DISTINCT week_number, customer_id, customer_name, country_cd, email_address, order_id, order_cost, order_items, discount, delivery_emp_id, delivery_id, star_rating, delivery_status, restaurant_id, restaurant_name, city_name, address, locality, longitude, latitude, cuisines, restaurant_rating FROM staged)
SELECT 'customer' AS entity, m.customer_id AS entity_id, 'customer_name' AS column_name, CAST(s.customer_name AS VARCHAR) AS stored_value, CAST(m.customer_name AS VARCHAR) AS master_value, CAST(count(*) AS BIGINT) AS rows FROM master m JOIN customer_dim s ON m.customer_id = s.customer_id WHERE m.customer_name IS DISTINCT FROM s.customer_name GROUP BY 2, 4, 5
UNION ALL
SELECT 'customer' AS entity, m.customer_id AS entity_id, 'email_address' AS column_name, CAST(s.email_address AS VARCHAR) AS stored_value, CAST(m.email_address AS VARCHAR) AS master_value, CAST(count(*) AS BIGINT) AS rows FROM master m JOIN customer_dim s ON m.customer_id = s.customer_id WHERE m.email_address IS DISTINCT FROM s.email_address GROUP BY 2, 4, 5
UNION ALL
SELECT 'customer' AS entity, m.customer_id AS entity_id, 'country_cd' AS column_name, CAST(s.country_cd AS VARCHAR) AS stored_value, CAST(m.country_cd AS VARCHAR) AS master_value, CAST(count(*) AS BIGINT) AS rows FROM master m JOIN customer_dim s ON m.customer_id = s.customer_id WHERE m.country_cd IS DISTINCT FROM s.country_cd GROUP BY 2, 4, 5
UNION ALL
SELECT 'restaurant' AS entity, m.restaurant_id AS entity_id, 'restaurant_name' AS column_name, CAST(s.restaurant_name AS VARCHAR) AS stored_value, CAST(m.restaurant_name AS VARCHAR) AS master_value, CAST(count(*) AS BIGINT) AS rows FROM master m JOIN restaurant_dim s ON m.restaurant_id = s.restaurant_id WHERE m.restaurant_name IS DISTINCT FROM s.restaurant_name GROUP BY 2, 4, 5
UNION ALL
SELECT 'restaurant' AS entity, m.restaurant_id AS entity_id, 'city_name' AS column_name, CAST(s.city_name AS VARCHAR) AS stored_value, CAST(m.city_name AS VARCHAR) AS master_value, CAST(count(*) AS BIGINT) AS rows FROM master m JOIN restaurant_dim s ON m.restaurant_id = s.restaurant_id WHERE m.city_name IS DISTINCT FROM s.city_name GROUP BY 2, 4, 5
UNION ALL
SELECT 'restaurant' AS entity, m.restaurant_id AS entity_id, 'country_cd' AS column_name, CAST(s.country_cd AS VARCHAR) AS stored_value, CAST(m.country_cd AS VARCHAR) AS master_value, CAST(count(*) AS BIGINT) AS rows FROM master m JOIN restaurant_dim s ON m.restaurant_id = s.restaurant_id WHERE m.country_cd IS DISTINCT FROM s.country_cd GROUP BY 2, 4, 5
UNION ALL
SELECT 'restaurant' AS entity, m.restaurant_id AS entity_id, 'address' AS column_name, CAST(s.address AS VARCHAR) AS stored_value, CAST(m.address AS VARCHAR) AS master_value, CAST(count(*) AS BIGINT) AS rows FROM master m JOIN restaurant_dim s ON m.restaurant_id = s.restaurant_id WHERE m.address IS DISTINCT FROM s.address GROUP BY 2, 4, 5
UNION ALL
SELECT 'restaurant' AS entity, m.restaurant_id AS entity_id, 'locality' AS column_name, CAST(s.locality AS VARCHAR) AS stored_value, CAST(m.locality AS VARCHAR) AS master_value, CAST(count(*) AS BIGINT) AS rows FROM master m JOIN restaurant_dim s ON m.restaurant_id = s.restaurant_id WHERE m.locality IS DISTINCT FROM s.locality GROUP BY 2, 4, 5
UNION ALL
SELECT 'restaurant' AS entity, m.restaurant_id AS entity_id, 'cuisines' AS column_name, CAST(s.cuisines AS VARCHAR) AS stored_value, CAST(m.cuisines AS VARCHAR) AS master_value, CAST(count(*) AS BIGINT) AS rows FROM master m JOIN restaurant_dim s ON m.restaurant_id = s.restaurant_id WHERE m.cuisines IS DISTINCT FROM s.cuisines GROUP BY 2, 4, 5
