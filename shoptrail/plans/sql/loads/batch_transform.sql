SELECT * EXCLUDE (line_id, arrived_at, valid)
FROM raw_events
WHERE event_id <> '' AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_timestamp, event_type, user_id, session_id, page_url, product_id, product_name,
             product_category, product_price, quantity, device_type, browser, country, city
) = 1
