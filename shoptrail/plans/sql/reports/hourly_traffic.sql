SELECT hour, count(*) AS event_count, count(DISTINCT user_id) AS unique_users FROM stored_events GROUP BY ALL
