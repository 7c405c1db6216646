-- Per-file profile of the staged extract rows.
WITH f AS (SELECT *, CAST(regexp_extract(source_file, '-w(\d\d)', 1) AS INTEGER) AS fw FROM order_feed),
c AS (SELECT source_file, count(*) AS rows, count_if(star_rating IS NULL) AS null_stars, count_if(delivery_emp_id IS NULL) AS null_courier,
  count_if(delivery_status IS NULL OR delivery_status NOT BETWEEN 1 AND 4) AS unknown_status, count_if(week_number <> fw) AS late_rows,
  count_if(coalesce(length(customer_name) > 20, false) OR coalesce(length(country_cd) > 25, false) OR coalesce(length(email_address) > 50, false) OR coalesce(length(restaurant_name) > 50, false)
    OR coalesce(length(city_name) > 60, false) OR coalesce(length(address) > 100, false) OR coalesce(length(locality) > 60, false) OR coalesce(length(cuisines) > 100, false)) AS too_long,
  count_if(delivery_status BETWEEN 1 AND 3 AND order_cost < discount) AS negative_revenue FROM f GROUP BY source_file),
d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM order_feed) GROUP BY source_file),
k AS (SELECT source_file, count(*) AS keys FROM (SELECT DISTINCT source_file, order_id, restaurant_id, delivery_id, customer_id FROM order_feed) GROUP BY source_file)
SELECT source_file, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows, CAST(rows - keys AS BIGINT) AS repeated_keys, CAST(null_stars AS BIGINT) AS null_stars,
  CAST(null_courier AS BIGINT) AS null_courier, CAST(unknown_status AS BIGINT) AS unknown_status, CAST(late_rows AS BIGINT) AS late_rows, CAST(too_long AS BIGINT) AS too_long,
  CAST(negative_revenue AS BIGINT) AS negative_revenue FROM c JOIN d USING (source_file) JOIN k USING (source_file)
