-- Weekly revenue from the facts next to revenue from master.
WITH staged AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, order_id, restaurant_id, delivery_id, customer_id ORDER BY file_row) AS rn FROM order_feed) WHERE rn = 1),
master AS (SELECT DISTINCT week_number, customer_id, customer_name, country_cd, email_address, order_id, order_cost, order_items, discount, delivery_emp_id, delivery_id, star_rating, delivery_status, restaurant_id, restaurant_name, city_name, address, locality, longitude, latitude, cuisines, restaurant_rating FROM staged), r AS (SELECT o.week_number, d.delivery_status, o.order_cost, o.discount FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id),
f AS (SELECT week_number, CAST(sum(CASE WHEN delivery_status = 4 THEN 0 WHEN delivery_status IN (1, 2, 3) THEN CAST(order_cost AS BIGINT) - discount END) AS BIGINT) AS fact_revenue FROM r GROUP BY 1),
m AS (SELECT week_number, CAST(sum(CASE WHEN delivery_status = 4 THEN 0 WHEN delivery_status IN (1, 2, 3) THEN CAST(order_cost AS BIGINT) - discount END) AS BIGINT) AS master_revenue FROM master GROUP BY 1)
SELECT coalesce(f.week_number, m.week_number) AS week_number, fact_revenue, master_revenue, CAST(coalesce(master_revenue, 0) - coalesce(fact_revenue, 0) AS BIGINT) AS difference
FROM f FULL OUTER JOIN m ON f.week_number IS NOT DISTINCT FROM m.week_number
