WITH observed AS (
    SELECT product_id, event_timestamp, max(product_price) AS price,
           row_number() OVER (PARTITION BY product_id ORDER BY event_timestamp)
               - row_number() OVER (PARTITION BY product_id, price ORDER BY event_timestamp) AS run
    FROM stored_events
    WHERE product_id <> '' AND event_timestamp IS NOT NULL AND product_price > 0
    GROUP BY product_id, event_timestamp
)
SELECT product_id, min(event_timestamp) AS valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       price AS product_price, count(*) AS observations
FROM observed
GROUP BY product_id, price, run
