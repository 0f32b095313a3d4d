SELECT browser, count(DISTINCT user_id) AS unique_users, count(*) AS total_events,
       sum(revenue) AS total_revenue
FROM stored_events
GROUP BY ALL
