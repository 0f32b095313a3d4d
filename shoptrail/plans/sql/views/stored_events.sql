-- The stored events in UTC, with their date fields, revenue and page.
SELECT * EXCLUDE (arrived_at),
       strftime(event_timestamp, '%H') AS hour,
       dayname(event_timestamp) AS day_of_week,
       event_timestamp::DATE AS date,
       CASE WHEN event_type = 'purchase' THEN product_price * quantity ELSE 0 END AS revenue,
       strftime(event_timestamp, '%Y') AS year,
       strftime(event_timestamp, '%m') AS month,
       strftime(event_timestamp, '%d') AS day,
       make_timestamp(epoch_us(arrived_at)) AS arrived_at,
       regexp_extract(page_url, '^[^?#]*') AS page
FROM (SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp) FROM shop_events)
