-- Deliveries with a courier per locality.
SELECT min(r.locality) AS locality, CAST(count(d.delivery_emp_id) AS BIGINT) AS no_of_employees
FROM delivery_fact d JOIN restaurant_dim r ON d.restaurant_id = r.restaurant_id GROUP BY lower(strip_accents(r.locality))
