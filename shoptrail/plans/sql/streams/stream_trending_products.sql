WITH counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(back) AS window_start, product_id,
           count(*) AS view_count
    FROM stored_events, unnest([0, 15, 30, 45]) AS offsets (back)
    WHERE event_type = 'page_view' AND product_id <> '' AND event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, product_id))::INTEGER
           AS product_rank,
       product_id, view_count
FROM counts
QUALIFY product_rank <= 3
