SELECT * EXCLUDE (arrived_at, page)
FROM stored_events
WHERE date = DATE '2026-01-01'
ORDER BY event_timestamp, event_id, event_type, user_id, session_id, page_url, product_id, product_name,
         product_category, product_price, quantity, device_type, browser, country, city
LIMIT 100
