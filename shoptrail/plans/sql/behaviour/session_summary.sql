SELECT session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS event_count, count(DISTINCT nullif(user_id, '')) AS user_count,
       count(DISTINCT nullif(product_id, '')) FILTER (event_type = 'page_view') AS products_viewed,
       count(*) FILTER (event_type = 'purchase') AS purchases, coalesce(sum(revenue), 0) AS revenue,
       first(page_url ORDER BY event_timestamp, page_url) FILTER (page_url <> '') AS entry_url,
       first(page_url ORDER BY event_timestamp DESC, page_url) FILTER (page_url <> '') AS exit_url
FROM stored_events
WHERE session_id <> '' AND event_timestamp IS NOT NULL
GROUP BY session_id
