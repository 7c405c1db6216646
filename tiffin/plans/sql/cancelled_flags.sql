-- Cancelled flag of each delivery.
SELECT delivery_id, delivery_status, CASE WHEN delivery_status = 4 THEN 1 ELSE 0 END AS cancelled FROM delivery_fact
