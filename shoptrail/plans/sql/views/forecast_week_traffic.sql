-- The events per device type in those hours of the forecast week that have any.
SELECT device_type, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS actual_events
FROM stored_events
WHERE device_type IN ('desktop', 'mobile', 'tablet') AND date >= '2026-01-26' AND date < '2026-02-02'
GROUP BY ALL
