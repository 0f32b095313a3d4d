SELECT day_of_week, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (event_type = 'purchase') AS purchases, sum(revenue) AS total_revenue
FROM stored_events
GROUP BY ALL
