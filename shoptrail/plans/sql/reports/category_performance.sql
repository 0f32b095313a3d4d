SELECT product_category,
       count(DISTINCT user_id) FILTER (event_type = 'page_view') AS viewers,
       count(DISTINCT user_id) FILTER (event_type = 'add_to_cart') AS cart_additions,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchasers,
       sum(revenue) AS total_revenue
FROM stored_events
WHERE product_category IS NOT NULL
GROUP BY ALL
