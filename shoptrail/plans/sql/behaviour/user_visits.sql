SELECT user_id, visit_no, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS event_count, count(DISTINCT nullif(session_id, '')) AS session_count,
       coalesce(sum(revenue), 0) AS revenue
FROM visit_events
GROUP BY user_id, visit_no
