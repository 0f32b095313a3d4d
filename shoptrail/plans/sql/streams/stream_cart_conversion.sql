WITH actions AS (
    SELECT * FROM stored_events WHERE session_id <> '' AND product_id <> '' AND event_timestamp IS NOT NULL
)
SELECT added.session_id, added.product_id, added.event_timestamp AS added_at,
       min(bought.event_timestamp) AS purchased_at, count(bought.event_timestamp) > 0 AS converted
FROM actions AS added
LEFT JOIN actions AS bought
    ON bought.event_type = 'purchase'
    AND bought.session_id = added.session_id AND bought.product_id = added.product_id
    AND bought.event_timestamp BETWEEN added.event_timestamp AND added.event_timestamp + INTERVAL 1 HOUR
WHERE added.event_type = 'add_to_cart'
GROUP BY ALL
