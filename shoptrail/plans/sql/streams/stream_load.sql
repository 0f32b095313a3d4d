SELECT * EXCLUDE (line_id, arrived_at, valid)
FROM raw_events
WHERE valid
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, line_id) = 1
