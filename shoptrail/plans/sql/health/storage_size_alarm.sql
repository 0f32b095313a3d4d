WITH objects AS (
    SELECT 'raw' AS area, octet_length(file_bytes) AS size, make_timestamp(epoch_us(delivered_at)) AS since
    FROM raw_files
    UNION ALL SELECT split_part(object_key, '/', 1), size_bytes, make_timestamp(epoch_us(modified_at))
    FROM stored_objects
), dates AS (
    SELECT area,
           unnest(generate_series(min(since)::DATE, (SELECT max(since)::DATE FROM objects), INTERVAL 1 DAY))::DATE
               AS size_date
    FROM objects
    GROUP BY area
)
SELECT area, size_date,
       coalesce(sum(size) FILTER (since::DATE = size_date), 0)::BIGINT AS added_bytes,
       sum(size)::BIGINT AS total_bytes,
       coalesce(sum(size) FILTER (since < size_date + 1 - CASE area WHEN 'raw' THEN 30 WHEN 'results' THEN 7 END), 0)
           ::BIGINT AS overdue_bytes,
       total_bytes > 1000000 AS alarm
FROM dates JOIN objects USING (area)
WHERE since::DATE <= size_date
GROUP BY area, size_date
