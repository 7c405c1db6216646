-- Mean items per week over customer orders.
WITH customer_orders AS (SELECT c.customer_id, c.customer_name, c.country_cd, o.order_id, o.restaurant_id, o.order_cost, o.order_items, o.discount, o.week_number FROM order_fact o JOIN customer_dim c ON o.customer_id = c.customer_id) SELECT week_number, CAST(sign(sum(order_items)) * sign(count(order_items)) * ((2 * abs(CAST(sum(order_items) AS HUGEINT)) * 10000 + abs(count(order_items))) // NULLIF(2 * abs(CAST(count(order_items) AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS avg_quantity FROM customer_orders GROUP BY week_number
