-- Restaurants per city.
SELECT min(city_name) AS city_name, CAST(count(restaurant_id) AS BIGINT) AS no_of_restaurants FROM restaurant_dim GROUP BY lower(strip_accents(city_name))
