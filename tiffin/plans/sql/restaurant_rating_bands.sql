-- Rating band of each restaurant.
SELECT restaurant_id, restaurant_rating, CASE WHEN restaurant_rating <= 3 THEN 'low' WHEN restaurant_rating < 4 THEN 'medium' WHEN restaurant_rating <= 5 THEN 'high' END AS rating_band FROM restaurant_dim
