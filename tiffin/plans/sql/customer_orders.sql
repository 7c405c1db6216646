-- Orders joined to their known customers.
WITH customer_orders AS (SELECT c.customer_id, c.customer_name, c.country_cd, o.order_id, o.restaurant_id, o.order_cost, o.order_items, o.discount, o.week_number FROM order_fact o JOIN customer_dim c ON o.customer_id = c.customer_id) SELECT * FROM customer_orders
