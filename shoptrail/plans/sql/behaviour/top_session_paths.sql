WITH entries AS (
    SELECT session_id, event_timestamp, event_type
    FROM stored_events
    WHERE session_id <> '' AND event_type <> '' AND event_timestamp IS NOT NULL
    QUALIFY event_type IS DISTINCT FROM
            lag(event_type) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_type)
), paths AS (
    SELECT string_agg(event_type, '>' ORDER BY event_timestamp, event_type) AS event_path
    FROM entries
    GROUP BY session_id
)
SELECT event_path, (row_number() OVER (ORDER BY count(*) DESC, event_path))::INTEGER AS path_rank,
       count(*) AS sessions, count(*) / sum(count(*)) OVER () AS session_share
FROM paths
GROUP BY event_path
QUALIFY path_rank <= 100
