WITH actions AS (
    SELECT *, max(event_timestamp) FILTER (event_type = 'add_to_cart')
                  OVER (PARTITION BY session_id, product_id) AS added_at
    FROM stored_events
    WHERE session_id <> '' AND product_id <> ''
), items AS (
    SELECT added_at, bool_or(event_type = 'purchase') AS bought,
           bool_or(event_type = 'remove_from_cart') AS dropped
    FROM actions
    WHERE event_timestamp >= added_at
    GROUP BY session_id, product_id, added_at
)
SELECT added_at::DATE AS cart_date, count(*) AS cart_items, count(*) FILTER (bought) AS purchased,
       count(*) FILTER (dropped AND NOT bought) AS removed, cart_items - purchased - removed AS abandoned,
       abandoned / cart_items AS abandonment_rate
FROM items
GROUP BY cart_date
