SELECT date_trunc('minute', event_timestamp) AS minute_start, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM stored_events
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
