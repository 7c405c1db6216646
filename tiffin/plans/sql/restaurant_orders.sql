-- Orders joined to their known restaurants.
SELECT r.restaurant_name, r.city_name, r.country_cd, r.cuisines, r.restaurant_rating, o.order_id, o.customer_id, o.restaurant_id, o.order_cost, o.order_items, o.discount, o.week_number
FROM order_fact o JOIN restaurant_dim r ON o.restaurant_id = r.restaurant_id
