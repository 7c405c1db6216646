-- Cancelled fraction per restaurant rating band.
WITH b AS (SELECT CASE WHEN r.restaurant_rating <= 3 THEN 'low' WHEN r.restaurant_rating < 4 THEN 'medium' WHEN r.restaurant_rating <= 5 THEN 'high' END AS rating_bucket, d.delivery_status
  FROM delivery_fact d JOIN restaurant_dim r ON d.restaurant_id = r.restaurant_id)
SELECT rating_bucket, CAST(count(*) AS BIGINT) AS all_orders, CAST(count_if(delivery_status = 4) AS BIGINT) AS cancellations, CAST(sign(count_if(delivery_status = 4)) * sign(count(*)) * ((2 * abs(CAST(count_if(delivery_status = 4) AS HUGEINT)) * 10000 + abs(count(*))) // NULLIF(2 * abs(CAST(count(*) AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS rate_of_cancellation FROM b GROUP BY 1
