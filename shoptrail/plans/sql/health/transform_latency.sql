SELECT make_timestamp(epoch_us(delivered_at))::DATE AS delivery_date, count(*) AS files,
       count(wait) AS transformed_files,
       list(wait ORDER BY wait)[(count(wait) * 50 + 99) // 100] AS p50_wait_seconds,
       list(wait ORDER BY wait)[(count(wait) * 95 + 99) // 100] AS p95_wait_seconds,
       max(wait) AS max_wait_seconds
FROM (
    SELECT delivered_at, (epoch_us(first_ok_at) - epoch_us(delivered_at)) / 1e6 AS wait
    FROM raw_files JOIN file_processing_audit USING (object_key)
)
GROUP BY delivery_date
