WITH counts AS (
    SELECT date_trunc('hour', event_timestamp) AS counted_hour, count(*) AS events
    FROM stored_events
    GROUP BY ALL
), hours AS (
    SELECT date + to_hours(range) AS hour_start
    FROM (SELECT DISTINCT date FROM stored_events), range(24)
    WHERE date >= (SELECT min(date) + 7 FROM stored_events)
), history AS (
    SELECT hour_start, back, coalesce(events, 0) AS events
    FROM (SELECT *, unnest(range(8)) AS back FROM hours)
    LEFT JOIN counts ON counted_hour = hour_start - to_hours(24 * back)
)
SELECT hour_start, max(events) FILTER (back = 0) AS event_count, avg(events) FILTER (back > 0) AS baseline_mean,
       stddev_samp(events) FILTER (back > 0) AS baseline_stddev,
       (event_count - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
       coalesce(round(abs(z_score), 6) > 3, false) AS is_anomaly
FROM history
GROUP BY hour_start
