-- Cities with at least a tenth of deliveries cancelled.
WITH j AS (SELECT r.city_name, d.delivery_status FROM delivery_fact d JOIN restaurant_dim r ON d.restaurant_id = r.restaurant_id)
SELECT min(city_name) AS city_name, CAST(count(*) AS BIGINT) AS all_orders, CAST(count_if(delivery_status = 4) AS BIGINT) AS cancelled_orders,
 CAST(sign(count_if(delivery_status = 4)) * sign(count(*)) * ((2 * abs(CAST(count_if(delivery_status = 4) AS HUGEINT)) * 10000 + abs(count(*))) // NULLIF(2 * abs(CAST(count(*) AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS rate_of_cancellations FROM j GROUP BY lower(strip_accents(city_name))
HAVING count_if(delivery_status = 4) * 10 >= count(*)
