SELECT event_id, arrived_at, min(event_timestamp) AS event_timestamp
FROM stored_events
WHERE event_id <> '' AND event_timestamp IS NOT NULL
GROUP BY event_id, arrived_at
QUALIFY (arrived_at <= lag(arrived_at) OVER (PARTITION BY event_id ORDER BY arrived_at) + INTERVAL 24 HOUR)
        IS NOT TRUE
