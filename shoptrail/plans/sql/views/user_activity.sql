-- The counts by which users are segmented.
SELECT user_id, count(DISTINCT nullif(session_id, '')) AS sessions,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (event_type = 'search') AS searches,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM shop_events
WHERE user_id <> ''
GROUP BY ALL
