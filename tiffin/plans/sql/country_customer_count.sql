-- Order rows with a customer per restaurant country.
SELECT min(r.country_cd) AS country_cd, CAST(count(o.customer_id) AS BIGINT) AS no_of_customers
FROM order_fact o JOIN restaurant_dim r ON o.restaurant_id = r.restaurant_id GROUP BY lower(strip_accents(r.country_cd))
