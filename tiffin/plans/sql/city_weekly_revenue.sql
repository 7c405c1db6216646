-- Deliveries, cancellations and revenue per city and week.
WITH order_rows AS (SELECT o.order_id, o.customer_id, o.restaurant_id, o.delivery_emp_id, o.order_cost, o.discount, o.week_number, d.delivery_id, d.delivery_status, d.star_rating FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id) SELECT min(r.city_name) AS city_name, o.week_number, CAST(count(*) AS BIGINT) AS deliveries, CAST(count_if(o.delivery_status = 4) AS BIGINT) AS cancelled,
 CAST(sum(CASE WHEN o.delivery_status = 4 THEN 0 WHEN o.delivery_status IN (1, 2, 3) THEN CAST(o.order_cost AS BIGINT) - o.discount END) AS BIGINT) AS revenue
FROM order_rows o JOIN restaurant_dim r ON o.restaurant_id = r.restaurant_id GROUP BY lower(strip_accents(r.city_name)), o.week_number
