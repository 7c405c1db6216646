-- Mean stars per courier and week.
WITH order_rows AS (SELECT o.order_id, o.customer_id, o.restaurant_id, o.delivery_emp_id, o.order_cost, o.discount, o.week_number, d.delivery_id, d.delivery_status, d.star_rating FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id) SELECT week_number, delivery_emp_id, CAST(sign(sum(star_rating)) * sign(count(star_rating)) * ((2 * abs(CAST(sum(star_rating) AS HUGEINT)) * 10000 + abs(count(star_rating))) // NULLIF(2 * abs(CAST(count(star_rating) AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS avg_delivery_rating FROM order_rows GROUP BY 1, 2
