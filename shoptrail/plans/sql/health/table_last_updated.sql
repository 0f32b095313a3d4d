WITH records AS (
    SELECT object_key AS key, make_timestamp(epoch_us(modified_at)) AS modified, NULL::TIMESTAMP AS registered
    FROM stored_objects
    WHERE starts_with(object_key, 'transformed/') AND size_bytes > 0
    UNION ALL SELECT folder, NULL, make_timestamp(epoch_us(registered_at)) FROM catalog_partitions
), parts AS (
    SELECT *, [
        try_cast([segment[len(part) + 2:] FOR segment IN split(key, '/')
                  IF regexp_full_match(segment, part || '=[0-9]+')][-1] AS INTEGER)
        FOR part IN ['year', 'month', 'day']
    ] AS numbers
    FROM records
), dated AS (
    SELECT modified,
           CASE WHEN numbers[1] BETWEEN 1 AND 9999 THEN try(make_date(numbers[1], numbers[2], numbers[3])) END
               AS partition_date,
           max(registered) OVER (PARTITION BY partition_date) AS newest_entry
    FROM parts
    WHERE modified IS NOT NULL OR partition_date IS NOT NULL
)
SELECT partition_date, count(modified) AS data_files, max(modified) AS last_updated,
       max(newest_entry) AS registered_at,
       count(modified) FILTER (newest_entry IS NULL OR modified > newest_entry) AS files_since_registered,
       CASE WHEN data_files = 0 THEN 'empty' WHEN registered_at IS NULL THEN 'unregistered'
            WHEN files_since_registered > 0 THEN 'changed' ELSE 'current' END AS state,
       (SELECT max(modified) FROM records) AS table_updated_at
FROM dated
GROUP BY partition_date
