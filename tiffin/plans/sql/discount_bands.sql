-- Discount band of each order.
SELECT order_id, discount, CASE WHEN discount BETWEEN 15 AND 18 THEN 'LOW' WHEN discount BETWEEN 19 AND 21 THEN 'Medium' WHEN discount >= 22 THEN 'HIGH' END AS discount_band FROM order_fact
