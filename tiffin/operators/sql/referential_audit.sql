-- Fact rows that the reporting joins drop or mismatch.
SELECT 'order_unknown_customer' AS "check", order_id AS row_id FROM order_fact o WHERE NOT EXISTS (SELECT 1 FROM customer_dim c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'order_unknown_restaurant', order_id FROM order_fact o WHERE NOT EXISTS (SELECT 1 FROM restaurant_dim r WHERE r.restaurant_id = o.restaurant_id)
UNION ALL SELECT 'order_without_delivery', order_id FROM order_fact o WHERE NOT EXISTS (SELECT 1 FROM delivery_fact d WHERE d.order_id = o.order_id)
UNION ALL SELECT 'delivery_unknown_order', delivery_id FROM delivery_fact d WHERE NOT EXISTS (SELECT 1 FROM order_fact o WHERE o.order_id = d.order_id)
UNION ALL SELECT 'delivery_unknown_restaurant', delivery_id FROM delivery_fact d WHERE NOT EXISTS (SELECT 1 FROM restaurant_dim r WHERE r.restaurant_id = d.restaurant_id)
UNION ALL SELECT 'delivery_restaurant_mismatch', d.delivery_id FROM delivery_fact d JOIN order_fact o ON d.order_id = o.order_id WHERE d.restaurant_id IS DISTINCT FROM o.restaurant_id
UNION ALL SELECT 'delivery_week_mismatch', d.delivery_id FROM delivery_fact d JOIN order_fact o ON d.order_id = o.order_id WHERE d.week_number IS DISTINCT FROM o.week_number
