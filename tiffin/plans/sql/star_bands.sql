-- Star band of each delivery.
SELECT delivery_id, star_rating, CASE WHEN star_rating IN (1, 2) THEN 'LOW' WHEN star_rating IN (3, 4) THEN 'MEDIUM' WHEN star_rating = 5 THEN 'HIGH' END AS star_band FROM delivery_fact
