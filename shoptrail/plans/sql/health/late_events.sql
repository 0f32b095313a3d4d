WITH lags AS (
    SELECT event_type,
           epoch_us(max(event_timestamp) OVER (
               ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) - epoch_us(event_timestamp) AS lag
    FROM stored_events
    WHERE event_timestamp IS NOT NULL
)
SELECT allowed_seconds, count(lag) AS late_rows, count(*) FILTER (event_type = 'purchase') AS late_purchases,
       late_rows / (SELECT nullif(count(*), 0) FROM lags) AS late_share
FROM unnest([60, 600, 3600, 86400, 604800]) AS limits (allowed_seconds)
LEFT JOIN lags ON lag > allowed_seconds::BIGINT * 1000000
GROUP BY allowed_seconds
