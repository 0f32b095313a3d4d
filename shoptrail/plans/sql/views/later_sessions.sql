-- The sessions that start at or after the training cut, and whether they bought.
SELECT session_id, count(*) FILTER (event_type = 'purchase') > 0 AS bought
FROM stored_events
WHERE session_id <> '' AND event_timestamp IS NOT NULL
GROUP BY ALL
HAVING min(event_timestamp) >= TIMESTAMP '2026-01-19'
