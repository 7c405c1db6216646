-- Deliveries, cancelled, late and on-time order rows per courier and week.
WITH r AS (SELECT o.delivery_emp_id, o.week_number, d.delivery_status FROM order_fact o JOIN delivery_fact d ON o.order_id = d.order_id WHERE o.delivery_emp_id IS NOT NULL)
SELECT delivery_emp_id, week_number, CAST(count(*) AS BIGINT) AS deliveries, CAST(count_if(delivery_status = 4) AS BIGINT) AS cancelled,
 CAST(count_if(delivery_status = 2) AS BIGINT) AS late, CAST(count_if(delivery_status = 1) AS BIGINT) AS on_time,
 CAST(sign(count_if(delivery_status = 4)) * sign(count(*)) * ((2 * abs(CAST(count_if(delivery_status = 4) AS HUGEINT)) * 10000 + abs(count(*))) // NULLIF(2 * abs(CAST(count(*) AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS cancel_rate, CAST(sign(count_if(delivery_status = 2)) * sign(count(*)) * ((2 * abs(CAST(count_if(delivery_status = 2) AS HUGEINT)) * 10000 + abs(count(*))) // NULLIF(2 * abs(CAST(count(*) AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS late_rate FROM r GROUP BY 1, 2
