WITH markers AS (
    SELECT event_id, count(*) AS times_sent, min(arrived_at) AS first_sent_at
    FROM checked_lines
    WHERE event_type = 'test' AND event_id <> ''
    GROUP BY event_id
)
SELECT markers.*, count(arrived_at) AS stored_rows, count(arrived_at) > 0 AS found
FROM markers LEFT JOIN shop_events USING (event_id)
GROUP BY ALL
