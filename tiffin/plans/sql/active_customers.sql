-- Distinct customers with an order at a known restaurant.
SELECT CAST(count(DISTINCT o.customer_id) AS BIGINT) AS total_customers FROM order_fact o JOIN restaurant_dim r ON o.restaurant_id = r.restaurant_id
