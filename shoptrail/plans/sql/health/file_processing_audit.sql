WITH mentions AS (
    SELECT DISTINCT notice_id, try(url_decode(replace(encoded, '+', ' '))) AS object_key
    FROM (SELECT notice_id, unnest(object_keys) AS encoded FROM file_notices)
    WHERE regexp_full_match(encoded, '([^%]|%[0-9A-Fa-f]{2})*')
)
SELECT object_key, count(DISTINCT notice_id) AS notice_count, count(run_id) AS run_count,
       count(*) FILTER (run_status = 'ok') AS ok_runs,
       CASE WHEN notice_count = 0 THEN 'unannounced' WHEN run_count = 0 THEN 'pending'
            WHEN ok_runs = 0 THEN 'failed' WHEN ok_runs = 1 THEN 'done' ELSE 'repeated' END AS outcome,
       min(make_timestamp(epoch_us(started_at))) FILTER (run_status = 'ok') AS first_ok_at
FROM raw_files LEFT JOIN mentions USING (object_key) LEFT JOIN transform_runs USING (notice_id)
GROUP BY object_key
