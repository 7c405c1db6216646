-- Status code in words.
SELECT delivery_id, delivery_status, CASE delivery_status WHEN 1 THEN 'On-time Delivery' WHEN 2 THEN 'Late Delivery' WHEN 3 THEN 'Early Delivery' WHEN 4 THEN 'Order Cancelled' END AS status_label FROM delivery_fact
