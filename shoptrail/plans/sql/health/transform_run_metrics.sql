SELECT time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(started_at))) AS period_start,
       count(*) FILTER (run_status <> 'throttled') AS invocations,
       count(*) FILTER (run_status = 'error') AS errors,
       count(*) FILTER (run_status = 'throttled') AS throttles,
       avg(duration_ms) FILTER (run_status <> 'throttled') AS avg_duration_ms,
       max(duration_ms) FILTER (run_status <> 'throttled') AS max_duration_ms,
       errors / nullif(invocations, 0) AS error_rate, errors * 20 > invocations AS alarm
FROM transform_runs
GROUP BY period_start
