WITH objects AS (
    SELECT 'raw' AS area, object_key, octet_length(file_bytes) AS size_bytes, delivered_at AS since, 30 AS days
    FROM raw_files
    UNION ALL
    SELECT 'results', object_key, size_bytes, modified_at, 7
    FROM stored_objects
    WHERE starts_with(object_key, 'results/')
)
SELECT area, object_key, size_bytes, (age // 86400000000)::INTEGER AS age_days
FROM (SELECT *, epoch_us(TIMESTAMP '2026-02-02') - epoch_us(since) AS age FROM objects)
WHERE age > days * 86400000000
