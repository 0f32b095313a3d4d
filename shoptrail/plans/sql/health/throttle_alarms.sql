WITH runs AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(started_at))) AS period, notice_id,
           run_status = 'throttled' AS throttled, bool_or(run_status = 'ok') OVER (PARTITION BY notice_id) AS recovered
    FROM transform_runs
), raised AS (
    SELECT period, period - row_number() OVER (ORDER BY period) * INTERVAL 5 MINUTE AS stretch
    FROM runs
    WHERE throttled
    GROUP BY period
)
SELECT min(period) AS alarm_start, max(period) + INTERVAL 5 MINUTE AS alarm_end,
       count(*) AS attempts, count(*) FILTER (throttled) AS throttles,
       count(DISTINCT notice_id) FILTER (throttled) AS notices_hit,
       count(DISTINCT notice_id) FILTER (throttled AND NOT recovered) AS notices_unrecovered
FROM runs JOIN raised USING (period)
GROUP BY stretch
