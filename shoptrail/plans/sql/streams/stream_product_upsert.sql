SELECT product_id,
       last(product_name ORDER BY event_timestamp, product_name) FILTER (product_name <> '') AS product_name,
       last(product_category ORDER BY event_timestamp, product_category) FILTER (product_category <> '')
           AS product_category,
       last(product_price ORDER BY event_timestamp, product_price) FILTER (product_price > 0)
           AS product_price,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM stored_events
WHERE product_id <> '' AND event_timestamp IS NOT NULL
GROUP BY product_id
