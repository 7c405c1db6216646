-- Orders with restaurants in Dubai, matched ignoring case and accents.
SELECT o.*, r.city_name FROM order_fact o JOIN restaurant_dim r ON o.restaurant_id = r.restaurant_id
WHERE lower(strip_accents(r.city_name)) = 'dubai'
