-- The events of the raw lines, with the table's columns first.
SELECT event_id, event_type, event_timestamp, user_id, session_id, page_url, product_id, product_name,
       product_category, product_price, quantity, device_type, browser, country, city,
       strftime(event_timestamp, '%H') AS hour,
       dayname(event_timestamp) AS day_of_week,
       event_timestamp::DATE AS date,
       CASE WHEN event_type = 'purchase' THEN product_price * quantity ELSE 0 END AS revenue,
       strftime(event_timestamp, '%Y') AS year,
       strftime(event_timestamp, '%m') AS month,
       strftime(event_timestamp, '%d') AS day,
       line_id, arrived_at, valid
FROM checked_lines
WHERE kind = 'event'
