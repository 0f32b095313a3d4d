SELECT event_id, count(*) AS copies,
       count(DISTINCT (event_type, event_timestamp, user_id, session_id, page_url, product_id, product_name,
                       product_category, product_price, quantity, device_type, browser, country, city))
           AS variants,
       count(DISTINCT date) AS event_dates, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM stored_events
WHERE event_id <> ''
GROUP BY event_id
HAVING copies > 1
