SELECT strftime(date, 'year=%Y/month=%m/day=%d') AS folder, year, month, day, count(*) AS row_count,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM stored_events
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
