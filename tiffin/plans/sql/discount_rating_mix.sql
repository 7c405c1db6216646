-- Star-band shares among high-discount order rows.
WITH order_rows AS (SELECT o.order_id, o.customer_id, o.restaurant_id, o.delivery_emp_id, o.order_cost, o.discount, o.week_number, d.delivery_id, d.delivery_status, d.star_rating FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id), b AS (SELECT CASE WHEN discount BETWEEN 15 AND 18 THEN 'LOW' WHEN discount BETWEEN 19 AND 21 THEN 'Medium' WHEN discount >= 22 THEN 'HIGH' END AS discount_bucket, CASE WHEN star_rating IN (1, 2) THEN 'LOW' WHEN star_rating IN (3, 4) THEN 'MEDIUM' WHEN star_rating = 5 THEN 'HIGH' END AS rating_bucket FROM order_rows),
h AS (SELECT * FROM b WHERE discount_bucket = 'HIGH'), t AS (SELECT count(*) AS n FROM h)
SELECT discount_bucket, rating_bucket, CAST(count(rating_bucket) AS BIGINT) AS cnt, CAST(sign(count(rating_bucket)) * sign(min(t.n)) * ((2 * abs(CAST(count(rating_bucket) AS HUGEINT)) * 10000 + abs(min(t.n))) // NULLIF(2 * abs(CAST(min(t.n) AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS ratio FROM h, t GROUP BY discount_bucket, rating_bucket
