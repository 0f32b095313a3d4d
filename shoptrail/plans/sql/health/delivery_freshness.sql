SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS event_count, avg(lag) AS avg_lag_seconds,
       max(lag) AS max_lag_seconds, list(lag ORDER BY lag)[(count(*) * 95 + 99) // 100] AS p95_lag_seconds,
       (epoch_us(max(arrived_at)) - epoch_us(max(event_timestamp))) / 1e6 AS freshness_seconds
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(event_timestamp)) / 1e6 AS lag FROM stored_events)
WHERE event_timestamp IS NOT NULL
GROUP BY hour_start
