-- Cancelled fraction per known restaurant.
SELECT r.restaurant_id, r.restaurant_name, r.city_name, CAST(count(*) AS BIGINT) AS all_orders, CAST(count_if(d.delivery_status = 4) AS BIGINT) AS cancellations,
 CAST(sign(count_if(d.delivery_status = 4)) * sign(count(*)) * ((2 * abs(CAST(count_if(d.delivery_status = 4) AS HUGEINT)) * 10000 + abs(count(*))) // NULLIF(2 * abs(CAST(count(*) AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS rate_of_cancellation
FROM delivery_fact d JOIN restaurant_dim r ON d.restaurant_id = r.restaurant_id GROUP BY 1, 2, 3
