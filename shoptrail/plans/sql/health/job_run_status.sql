WITH runs AS (
    SELECT *, count(*) FILTER (run_status = 'SUCCEEDED')
                  OVER (PARTITION BY job_name ORDER BY started_at DESC, job_run_id DESC) AS later_successes
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(started_at)) AS started_at) FROM job_runs)
    WHERE started_at < TIMESTAMP '2026-02-02'
)
SELECT job_name, count(*) AS runs, count(*) FILTER (run_status = 'SUCCEEDED') AS successes,
       count(*) FILTER (run_status IN ('FAILED', 'TIMEOUT')) AS failures,
       avg(duration_ms) AS avg_duration_ms, max(duration_ms) AS max_duration_ms,
       coalesce(sum(workers::BIGINT * duration_ms / 3600000), 0) AS worker_hours,
       last(run_status ORDER BY started_at, job_run_id) AS last_status,
       max(started_at) FILTER (run_status = 'SUCCEEDED') AS last_success_at,
       (epoch_us(TIMESTAMP '2026-02-02') - epoch_us(last_success_at)) // 1000000 AS success_age_seconds,
       count(*) FILTER (run_status IN ('FAILED', 'TIMEOUT') AND later_successes = 0) AS failures_since_success
FROM runs
GROUP BY job_name
