-- Deliveries joined to their known restaurants.
SELECT r.restaurant_id, r.restaurant_name, r.city_name, r.country_cd, r.restaurant_rating, d.delivery_id, d.delivery_emp_id, d.order_id, d.delivery_status, d.star_rating, d.week_number
FROM delivery_fact d JOIN restaurant_dim r ON d.restaurant_id = r.restaurant_id
