WITH actions AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_timestamp) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS in_minute
    FROM (SELECT DISTINCT user_id, event_timestamp FROM stored_events)
    WHERE user_id <> '' AND event_timestamp IS NOT NULL
)
SELECT user_id, max(in_minute) AS peak_actions,
       first(event_timestamp ORDER BY in_minute DESC, event_timestamp) AS peak_start, count(*) AS total_actions
FROM actions
GROUP BY user_id
HAVING peak_actions >= 20
