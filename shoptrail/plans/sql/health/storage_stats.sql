WITH objects AS (
    SELECT 'raw' AS area, object_key, octet_length(file_bytes) AS size_bytes FROM raw_files
    UNION ALL SELECT split_part(object_key, '/', 1), object_key, size_bytes FROM stored_objects
), parts AS (
    SELECT *, [
        try_cast([segment[len(part) + 2:] FOR segment IN split(object_key, '/')
                  IF regexp_full_match(segment, part || '=[0-9]+')][-1] AS INTEGER)
        FOR part IN ['year', 'month', 'day']
    ] AS numbers
    FROM objects
), stats AS (
    SELECT area,
           CASE WHEN numbers[1] BETWEEN 1 AND 9999 THEN try(make_date(numbers[1], numbers[2], numbers[3])) END
               AS folder_date,
           count(*) AS file_count, count(*) FILTER (size_bytes = 0) AS empty_files,
           sum(size_bytes)::BIGINT AS total_bytes, max(size_bytes) AS max_bytes
    FROM parts
    GROUP BY ALL
)
SELECT stats.*, stats.total_bytes / nullif(raw.total_bytes, 0) AS ratio_to_raw
FROM stats LEFT JOIN stats AS raw ON raw.area = 'raw' AND raw.folder_date = stats.folder_date
