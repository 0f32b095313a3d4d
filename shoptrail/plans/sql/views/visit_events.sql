-- The events that have a user and a time, each with the number of its visit.
SELECT *, 1 + count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit_no
FROM (
    SELECT *, event_timestamp - INTERVAL 30 MINUTE
              > lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS after_pause
    FROM stored_events
    WHERE user_id <> '' AND event_timestamp IS NOT NULL
)
