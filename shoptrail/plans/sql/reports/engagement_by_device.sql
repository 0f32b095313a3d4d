SELECT device_type, count(DISTINCT user_id) AS unique_users, count(*) AS total_events,
       total_events / nullif(unique_users, 0) AS events_per_user
FROM shop_events
GROUP BY device_type
