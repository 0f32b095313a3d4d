SELECT report_name, make_timestamp(epoch_us(started_at))::DATE AS run_date,
       count(*) AS runs, count(*) FILTER (run_status = 'FAILED') AS failed_runs,
       avg(seconds) AS avg_seconds,
       list(seconds ORDER BY seconds)[(count(seconds) * 95 + 99) // 100] AS p95_seconds,
       max(seconds) AS max_seconds,
       coalesce(sum(bytes_scanned), 0)::BIGINT AS total_bytes, total_bytes * 5e-12 AS cost_usd,
       count(*) FILTER (partitions_total > 1 AND partitions_read >= partitions_total) AS unpruned_runs
FROM (SELECT DISTINCT *, CASE WHEN run_status = 'SUCCEEDED' THEN duration_ms / 1000 END AS seconds FROM report_runs)
GROUP BY report_name, run_date
