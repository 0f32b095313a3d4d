SELECT user_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM visit_events
GROUP BY user_id, visit_no
