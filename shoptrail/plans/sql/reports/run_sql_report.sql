SELECT year, month, device_type, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       sum(revenue) AS revenue
FROM stored_events
WHERE event_type = 'purchase'
GROUP BY ALL
