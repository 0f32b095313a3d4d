WITH cleaned AS (
    SELECT nullif(COLUMNS(['event_id', 'event_type']), '') AS '\0', event_timestamp,
           nullif(COLUMNS(['user_id', 'session_id', 'page_url']), '') AS '\0',
           nullif(COLUMNS(['product_id', 'product_name', 'product_category']), '') AS '\0',
           nullif(COLUMNS(['product_price', 'quantity']), 0) AS '\0',
           nullif(COLUMNS(['device_type', 'browser', 'country', 'city']), '') AS '\0',
           hour, day_of_week, date, revenue, year, month, day
    FROM stored_events
)
SELECT * REPLACE (CASE WHEN event_type = 'purchase' THEN product_price * quantity ELSE 0 END AS revenue)
FROM cleaned
WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_timestamp, event_type, user_id, session_id, page_url, product_id, product_name,
             product_category, product_price, quantity, device_type, browser, country, city
) = 1
